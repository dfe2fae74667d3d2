"""Mix sources to target weights by systematic sampling.

A source's target is its share of all words by weight, up to a limit of copies. Every document of a source is expected
to be taken target / source size times. These expected copies are summed up along the source's documents in order of
size, one random offset is added, and a document is taken once for each whole number that the sum crosses on it. Each
document is so taken its expected number of times, rounded down or up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import BROADCAST_ROW_LIMIT
from .common import row_key, written

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Offsets tried for each source: the first that takes within TOLERANCE of the target counts, or else the nearest one.
OFFSETS, TOLERANCE = 64, 0.001
WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sources: DataFrame, source_col: str = "source", weights: Sequence[float] = WEIGHTS,
                  max_copies: float = MAX_COPIES) -> DataFrame:
    """Add `target` to a table with one row for each source and its `source_size`.

    Sources in code-point order, null last, take the weights in turn. The sizes' total is shared by weight. No target
    passes `max_copies` times the source's size; what lies above is shared again among the others.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), in_turn % len(weights) + 1)
    weighed = sources.withColumn("__weight", weight).withColumn("__limit", F.col("source_size") * float(max_copies))
    # Sources reach their limit in this order. Sharing what the earlier ones leave gives each a level of words per unit
    # of weight; it rises as long as sources are at their limit, so the highest level is the one that holds for the rest.
    order = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col(source_col).asc_nulls_last())
    everywhere = Window.partitionBy()
    taken = F.coalesce(F.sum("__limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("__weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("__level", (F.sum("source_size").over(everywhere) - taken) / left)
    target = F.least("__limit", F.max("__level").over(everywhere) * F.col("__weight"))
    return levels.withColumn("target", target).drop("__weight", "__limit", "__level")


def _small(table: DataFrame) -> DataFrame:
    """A table by source, to be broadcast if its size allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROW_LIMIT else table


def _ranked(rows: DataFrame) -> DataFrame:
    """Add `__rank`, each row's place from 1 in its source, however many rows one source has."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("__source").asc_nulls_last(), "__tie"]
    sorted_rows = written(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns(
        {"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()}), "source-order")
    # one row for each source and partition that meet: at most sources + partitions
    met = sorted_rows.groupBy("__source", "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    shift = met.select(F.col("__source").alias("__s"), F.col("__part").alias("__p"),
                       (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    same = F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__part") == F.col("__p"))
    return (sorted_rows.join(_small(shift), same).withColumn("__rank", F.col("__at") + F.col("__shift"))
            .drop("__part", "__at", "__s", "__p", "__shift"))


def _copies(offset: Column) -> Column:
    """Whole numbers that the sum of expected copies crosses on a row."""
    end = F.floor(F.col("__rank") * F.col("__rate") + offset)
    return end - F.floor((F.col("__rank") - 1) * F.col("__rate") + offset)


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 42, carry: Sequence[str] | None = None) -> DataFrame:
    """Add a struct column `mix` to all rows: `size` in words, `source_size`, the source's `target` and `copies` to take.

    `carry` names the columns to return, all by default; one named `mix` is replaced. Null texts have no words. Null
    sources are one source of their own. Repeated rows are rows like others. The same rows give the same mix however they
    are stored. An empty table stays empty.
    """
    carry = [c for c in (carry or docs.columns) if c != "mix"]
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = _ranked(docs.select(F.struct(*carry).alias("__row"), F.col(source_col).cast("string").alias("__source"),
                               size.alias("__size"), row_key(id_col, text_col).alias("__tie")))
    sources = rows.groupBy("__source").agg(F.sum("__size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Offsets are multiples of 1/65536, so that whole rates give whole copies at any rank.
    start = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("__source", F.lit("\0null"))), F.lit(65536)) / 65536
    shared = written(share_targets(sources, "__source", weights, max_copies).select(
        F.col("__source").alias("__s"), "source_size", "target", rate.alias("__rate"), start.alias("__start")), "source-targets")
    same = F.col("__source").eqNullSafe(F.col("__s"))
    offsets = [(F.col("__start") + i / OFFSETS) % 1.0 for i in range(OFFSETS)]
    tried = rows.join(_small(shared), same).groupBy("__s", "target", "__start").agg(
        *[F.sum(F.col("__size") * _copies(o)).alias(f"__taken{i}") for i, o in enumerate(offsets)])
    miss = [F.struct(F.greatest(F.abs(F.col(f"__taken{i}") - F.col("target")), F.col("target") * TOLERANCE).alias("by"),
                     F.lit(i).alias("at"), o.alias("offset")) for i, o in enumerate(offsets)]
    chosen = tried.select(F.col("__s").alias("__c"), F.array_min(F.array(*miss))["offset"].alias("__offset"))
    plan = written(shared.join(chosen, F.col("__s").eqNullSafe(F.col("__c"))).drop("__c", "__start"), "source-offsets")
    return rows.join(_small(plan), same).select("__row.*", F.struct(
        F.col("__size").alias("size"), "source_size", "target", _copies(F.col("__offset")).alias("copies")).alias("mix"))


def take_mix(planned: DataFrame) -> DataFrame:
    """The mixed corpus: every planned row once for each copy to take."""
    return planned.withColumn("mix", F.explode(F.array_repeat("mix", F.col("mix.copies").cast("int")))).drop("mix")
