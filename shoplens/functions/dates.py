"""Dates of reviews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(c: str | Column) -> Column:
    """``YYYY-MM`` of a text of the form ``YYYY-MM-DDThh:mm:ssZ``; null for any other text and for impossible dates."""
    c = F.col(c) if isinstance(c, str) else c
    exact = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\\z")
    return F.when(exact & c.try_cast("timestamp").isNotNull(), F.substring(c, 1, 7))
