"""Portable seeded hash used for every pseudo-random choice.

``h(key)`` is the first 15 hex digits of ``md5('<seed>:<key>')`` read as a
non-negative 60-bit integer.  It depends only on the key and the seed, never
on row order or partitioning, and the same value is easy to compute in other
SQL engines (``('0x' || substr(md5(s), 1, 15))::BIGINT``), which keeps
samples and splits reproducible outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, salt: str, *cols: str | Column) -> Column:
    """60-bit hash of ``'<seed>/<salt>:<col1>:<col2>...'``.

    ``salt`` names the purpose (cap, split, fold, ...) so that different
    draws with the same seed are independent of one another.
    """
    parts = [F.lit(f"{seed}/{salt}")] + [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def hash_key_sql(seed: int | str, salt: str, *cols: str) -> str:
    """The same hash as a DuckDB expression, for reference queries."""
    inner = " || ':' || ".join([f"'{seed}/{salt}'"] + [f"CAST({c} AS VARCHAR)" for c in cols])
    return f"('0x' || substr(md5({inner}), 1, 15))::BIGINT"
