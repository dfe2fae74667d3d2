"""Exact ranks without a single-partition window.

A window ordered over a whole table (or over a handful of classes) runs in
one task per partition key.  These helpers rank in two levels instead: rows
are grouped into blocks by a coarse prefix of the ordering, block sizes are
counted (a small table), prefix sums of those counts give each block's
offset, and a window only orders rows *within* a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import HASH_BITS


def block_rank(
    df: DataFrame,
    group: Sequence[str],
    block: Sequence[str],
    within: Sequence[str | Column],
    out: str = "rank",
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based rank within ``group`` ordered by ``block`` then ``within``.

    ``block`` columns are a prefix of the order that splits each group into
    many bounded blocks.  With ``limit``, blocks that start past it are
    dropped before ranking and only ranks <= ``limit`` are kept.
    """
    group, block = list(group), list(block)
    sizes = df.groupBy(*group, *block).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if limit is not None:
        offsets = offsets.filter(F.col("_off") < limit)
    ranked = df.join(offsets, group + block, "inner")
    inner = Window.partitionBy(*group, *block).orderBy(*within)
    ranked = ranked.withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("bigint")).drop("_off")
    if limit is not None:
        ranked = ranked.filter(F.col(out) <= limit)
    return ranked


def hash_bucket_bits(n_rows: int, rows_per_block: int = 200_000) -> int:
    """Number of top hash bits that gives blocks of about ``rows_per_block``."""
    bits = 0
    while (n_rows >> bits) > rows_per_block and bits < 24:
        bits += 1
    return bits


def hash_rank(
    df: DataFrame,
    group: Sequence[str],
    hash_col: str,
    tiebreak: Sequence[str],
    n_rows: int,
    out: str = "rank",
    limit: int | None = None,
) -> DataFrame:
    """Exact 1-based rank by a uniform hash within ``group``.

    Blocks are the top bits of the hash, sized from ``n_rows`` so that each
    block holds a bounded number of rows however the groups are skewed.
    """
    bits = hash_bucket_bits(n_rows)
    keyed = df.withColumn("_blk", F.shiftright(F.col(hash_col), HASH_BITS - bits))
    ranked = block_rank(keyed, group, ["_blk"], [hash_col, *tiebreak], out=out, limit=limit)
    return ranked.drop("_blk")
