"""Deal documents into shards of near equal bytes by histogram sort.

Rows are ordered by a key in which equal texts are neighbours. Rounds count the exact bytes between probes across all
partitions and refine only the intervals that hold a shard's ideal edge, until every edge is within tolerance. Then one
range exchange sorts the rows. Even a text with very many copies is cut, since the key's lower bits hash the row's id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import without, written

KEY_BITS = 62  # an edge may lie just behind the last key and must still fit a long
ID_BITS = 24
PROBE_BITS = 13
#: Largest distance of an edge from its ideal place, as a share of a shard's bytes.
TOLERANCE = 0.005


def order_key(group: Column, row_id: Column) -> Column:
    """62-bit key: 38 bits of the group's hash, then 24 bits of the row's."""
    high = F.shiftrightunsigned(F.xxhash64(group), 64 - (KEY_BITS - ID_BITS))
    return F.shiftleft(high, ID_BITS) + F.shiftrightunsigned(F.xxhash64(row_id), 64 - ID_BITS)


def find_edges(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2, ... begin; `sizes` has the columns key and size.

    Each round returns at most 2**13 sums for each edge that is still open.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ideal = {i: total * i / shards for i in range(1, shards)}
    edges: dict[int, int] = {}
    opened: dict[int, list[int]] = {0: list(ideal)}
    below = {0: 0}
    shift = KEY_BITS
    while opened and total:
        step = min(PROBE_BITS, shift)
        part = F.shiftright("key", shift)
        rows = sizes if shift == KEY_BITS else sizes.filter(part.isin(list(opened)))
        counted = rows.groupBy(F.shiftright("key", shift - step).alias("at")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        shift -= step
        found: dict[int, list[tuple[int, int, int]]] = {}
        for r in counted:
            found.setdefault(r["at"] >> step, []).append((r["at"], r["size"], r["n"]))
        again: dict[int, list[int]] = {}
        next_below: dict[int, int] = {}
        for place, targets in opened.items():
            so_far, spots = below[place], []
            for at, size, n in sorted(found[place]):
                spots.append((at, so_far, so_far + size, n))
                so_far += size
            for i in targets:
                at, low, high, n = next(s for s in spots if s[2] >= ideal[i])
                near, key = min((abs(ideal[i] - low), at << shift), (abs(high - ideal[i]), (at + 1) << shift))
                if near <= tolerance * total / shards or shift == 0 or n == 1:
                    edges[i] = key
                else:
                    again.setdefault(at, []).append(i)
                    next_below[at] = low
        opened, below = again, next_below
    return [edges[i] for i in sorted(edges)]


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", extra_bytes: int = 16,
                   carry: Sequence[str] | None = None) -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (the row's place in its shard, gapless from 0) to all rows.

    A row's size is its text's UTF-8 bytes plus `extra_bytes`; a null text has none. `carry` names the columns to
    return, all by default. Repeated rows and rows with null ids get slots of their own, a single huge text can make
    its shard larger than the others, and an empty table stays empty. Columns that have the added names already are replaced.
    """
    carry = without(carry or docs.columns, "size", "shard", "slot")
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = {"__size": F.octet_length(text).cast("long") + extra_bytes,
           "__key": order_key(text, F.coalesce(F.col(id_col).cast("string"), F.lit("")))}
    keyed = docs.withColumns(own).select(*carry, *own)
    edges = find_edges(written(keyed.select(F.col("__key").alias("key"), F.col("__size").alias("size")), "shard-sizes"), shards)
    shard = reduce(lambda a, b: a + b, [(F.col("__key") >= e).cast("int") for e in edges], F.lit(0))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = written(keyed.withColumn("__shard", shard).repartitionByRange(parts, "__key").sortWithinPartitions("__key")
                   .withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}), "shards")
    # one row for each shard and partition that meet: at most shards + partitions
    met = rows.groupBy("__shard", "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    met = met.select("__shard", "__part", (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"))
    out = rows.join(F.broadcast(met), ["__shard", "__part"])
    return out.select(*carry, F.col("__size").alias("size"), F.col("__shard").alias("shard"),
                      (F.col("__at") + F.col("__shift")).alias("slot"))
