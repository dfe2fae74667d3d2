"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension side is broadcast.  Above it the join is left
# to the planner (sort-merge, with adaptive skew handling).
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT, n_rows: int | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it is proven small.

    The row count of ``small`` is measured first; the broadcast hint is added
    only below ``row_limit``.  A broadcast side must be the one whose rows
    are not preserved, so for ``how='right'`` (keep every row of ``small``)
    the planner picks the strategy.
    """
    if how == "right":
        return big.join(small, on, how)
    n = small.count() if n_rows is None else n_rows
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table that must stay small (model state, levels, a lexicon).

    Raises instead of pulling an unbounded table onto the driver.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Spread a few large input partitions over every core before heavy parsing.

    A table landed as a single file is read by one task; when there are
    fewer input partitions than the cluster's default parallelism, rows are
    redistributed first.  Inputs that already have enough partitions are
    left as they are, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
