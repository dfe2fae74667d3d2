"""Permutation importance: how much a fitted model's test error rises when
one input column is shuffled among the test rows.

Every (column, repeat) permutation is produced at once: test rows are
exploded over the (column, repeat) pairs, ranked by their own hash and,
as donors, by a (column, repeat)-salted hash within each pair, and joined
rank to rank.  The row at rank i takes the donor's value of that one
column.  All permuted copies are then scored in one pass and grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .boosting import BoostedStumps
from .features import NUMERIC_COLUMNS, tabular_features
from .ranking import hash_rank


def permutations(df: DataFrame, cols: Sequence[str], repeats: int, seed: int, key: str = "nmId") -> DataFrame:
    """``df`` repeated once per (column, repeat) with that column permuted; adds ``_col``, ``_rep``."""
    cols = list(cols)
    n = df.count()
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.lit(r).alias("_rep")) for c in cols for r in range(repeats)])
    base = hash_rank(df.withColumn("_h", seeded_hash(seed, "perm-base", key)), [], "_h", [key], n, out="_r")
    base = base.select("*", F.inline(pairs)).drop("_h")
    donors = df.select(key, F.struct(*cols).alias("_d")).select("*", F.inline(pairs))
    donors = donors.withColumn("_h", seeded_hash(seed, "perm", "_col", "_rep", key))
    donors = hash_rank(donors, ["_col", "_rep"], "_h", [key], n, out="_r").select("_col", "_rep", "_r", "_d")
    j = base.join(donors, ["_col", "_rep", "_r"])
    return j.select(*[F.when(F.col("_col") == c, F.col("_d")[c]).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                      for c in df.columns], "_col", "_rep")


def summarise(values: DataFrame, original: float, higher_is_better: bool, name: str) -> DataFrame:
    """(name, importance, sd) from per-(column, repeat) metric values."""
    delta = (F.lit(original) - F.col("value")) if higher_is_better else (F.col("value") - F.lit(original))
    return values.groupBy("_col").agg(F.avg(delta).alias("importance"), F.stddev_pop("value").alias("sd")).select(
        F.col("_col").alias(name), "importance", "sd")


def attribute_parts(split_cat: DataFrame, model: BoostedStumps, seed: int) -> DataFrame:
    """Each product's predicted rating as the mean prediction of train rows plus one part per attribute.

    The model adds one function per feature, so an attribute's Shapley value against the train rows is its function's
    value less the mean of that over them, whatever the order in which attributes are set. A category's levels are one
    attribute. Brands of all rows are encoded from all train rows, so that equal products get equal parts.
    """
    rows = tabular_features(split_cat, seed, out_of_fold=False)
    width = len(model.steps)
    places = {c: [i] for i, c in enumerate(NUMERIC_COLUMNS)}
    places |= {"category": range(len(NUMERIC_COLUMNS), width - 1), "brand": [width - 1]}
    parts = {c: sum((model.part(i) for i in own), F.lit(0.0)) for c, own in places.items()}
    values = rows.select("nmId", "split", *[v.alias(f"_{c}") for c, v in parts.items()])
    means = values.filter("split = 'train'").agg(*[F.avg(f"_{c}").alias(c) for c in parts]).first().asDict()
    names = ["price", "n_photos", "brand", "category", "n_reviews", "n_colors", "title_len"]
    base = model.mean + sum(m or 0.0 for m in means.values())
    return values.select("nmId", (F.lit(model.mean) + sum((F.col(f"_{c}") for c in parts), F.lit(0.0))).alias("pred_rating"),
                         F.lit(base).alias("base_rating"), *[(F.col(f"_{c}") - F.lit(means[c])).alias(f"by_{c}") for c in names])
