"""Seeded sampling, shuffling and exact-size splits.

Every draw is a rank by the portable seeded hash of the row key
(``functions.hashing``), so results do not depend on row order or
partitioning and are independent of the data columns.  Ranks are exact and
computed per hash block (``operators.ranking``), never in one task per
class.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .ranking import hash_rank

DEFAULT_SEED = 42
DEFAULT_CAP = 20_000
SPLITS = ("train", "val", "test")


def _ranked(df: DataFrame, key: Sequence[str], seed: int, salt: str, group: Sequence[str] = (),
            limit: int | None = None, n_rows: int | None = None) -> DataFrame:
    n = df.count() if n_rows is None else n_rows
    h = df.withColumn("_h", seeded_hash(seed, salt, *key))
    return hash_rank(h, list(group), "_h", list(key), n, out="_rank", limit=limit)


def cap_per_class(df: DataFrame, label: str = "mark", cap: int = DEFAULT_CAP, seed: int = DEFAULT_SEED,
                  key: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Exactly min(cap, n_c) rows of each class, uniform without replacement.

    The rows kept are those with the ``cap`` smallest hashes in their class.
    Hash blocks that start past the cap are dropped before any ranking.
    """
    r = _ranked(df, key, seed, "cap", group=[label], limit=cap)
    return r.select(*df.columns)


def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, key: Sequence[str] = ("file", "line_no"),
                 out: str = "pos") -> DataFrame:
    """Add ``pos``, a seeded random permutation of 1..n."""
    r = _ranked(df, key, seed, "shuffle")
    return r.select(*df.columns, F.col("_rank").alias(out))


def split_sizes(n: int, test: float = 0.2, val: float = 0.1) -> tuple[int, int, int]:
    """(n_train, n_val, n_test): test = ceil(test n); val = ceil(val / (1 - test) of the rest)."""
    t, v = Fraction(str(test)), Fraction(str(val))
    n_test = math.ceil(t * n)
    rest = n - n_test
    n_val = math.ceil(v / (1 - t) * rest)
    return rest - n_val, n_val, n_test


def split_random(df: DataFrame, key: Sequence[str] = ("nmId",), seed: int = DEFAULT_SEED,
                 test: float = 0.2, val: float = 0.1, out: str = "split") -> DataFrame:
    """Assign exactly n_test test rows, n_val val rows and the rest to train."""
    n = df.count()
    _, n_val, n_test = split_sizes(n, test, val)
    r = _ranked(df, key, seed, "split", n_rows=n)
    split = F.when(F.col("_rank") <= n_test, "test").when(F.col("_rank") <= n_test + n_val, "val").otherwise("train")
    return r.select(*df.columns, split.alias(out))


def largest_remainder(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` over classes in proportion to ``counts``.

    Each class gets floor(total n_c / n); the leftover units go to the
    largest remainders, ties to the smaller class label.  Integer
    arithmetic only, so the quotas are exact.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) - base[c] * n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_quotas(counts: dict[int, int], test: float = 0.2, val: float = 0.1) -> dict[int, tuple[int, int]]:
    """Per class (n_test, n_val) preserving class shares in both draws."""
    n = sum(counts.values())
    _, n_val, n_test = split_sizes(n, test, val)
    t = largest_remainder(n_test, counts)
    left = {c: counts[c] - t[c] for c in counts}
    v = largest_remainder(n_val, left)
    return {c: (t[c], v[c]) for c in counts}


def split_stratified(df: DataFrame, label: str = "mark", key: Sequence[str] = ("file", "line_no"),
                     seed: int = DEFAULT_SEED, test: float = 0.2, val: float = 0.1, out: str = "split") -> DataFrame:
    """70/10/20 split with class shares preserved by largest-remainder quotas.

    Class counts (a handful of numbers) come to the driver to fix the
    quotas; rows never do.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, test, val)
    n = sum(counts.values())
    r = _ranked(df, key, seed, "stratify", group=[label], n_rows=n)
    t_q = F.lit(None).cast("bigint")
    v_q = F.lit(None).cast("bigint")
    for c, (nt, nv) in quotas.items():
        t_q = F.when(F.col(label) == F.lit(c), F.lit(nt)).otherwise(t_q)
        v_q = F.when(F.col(label) == F.lit(c), F.lit(nv)).otherwise(v_q)
    split = F.when(F.col("_rank") <= t_q, "test").when(F.col("_rank") <= t_q + v_q, "val").otherwise("train")
    return r.select(*df.columns, split.alias(out))


def balanced_subsample(df: DataFrame, label: str = "mark", seed: int = DEFAULT_SEED,
                       key: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """Downsample every class to the size of the rarest class present."""
    m = df.groupBy(label).count().agg(F.min("count")).first()[0]
    if m is None:
        return df.limit(0)
    r = _ranked(df, key, seed, "balance", group=[label], limit=int(m))
    return r.select(*df.columns)


def fold_ids(df: DataFrame, k: int = 5, key: Sequence[str] = ("nmId",), seed: int = DEFAULT_SEED,
             out: str = "fold") -> DataFrame:
    """Seeded partition into k folds of near-equal size (sizes differ by at most one)."""
    r = _ranked(df, key, seed, "fold")
    return r.select(*df.columns, ((F.col("_rank") - 1) % k).cast("int").alias(out))
