"""Expressions that must not be evaluated more than once for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose value is computed once, however often later filters and columns use it.

    The optimizer copies a plain projection into every expression above it. It does not copy a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
