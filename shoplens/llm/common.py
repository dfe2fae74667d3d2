"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.storage import new_run_dir

ROW_KEY = "__row_key"


def row_key(id_col: str, text_col: str) -> Column:
    """64-bit key of a row's id and text.

    It needs no unique or non-null ids: rows that share id and text share the key, and every operator gives
    such rows the same verdict.
    """
    return F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("\0null")), F.coalesce(F.col(text_col), F.lit("")))


def without(columns: Iterable[str], *added: str) -> list[str]:
    """The columns that an operator passes through: all but those named, in any case, like the ones it adds."""
    names = {a.lower() for a in added}
    return [c for c in columns if c.lower() not in names]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that a lost executor costs no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """Partitions for a shuffle whose rows a Python task reads whole."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
