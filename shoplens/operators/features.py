"""Train-fitted tabular features for the rating model.

Each transform is fitted on train rows only and applied to every split.
Fitted state is model-sized (a few statistics per column, one level per
category, one row per brand) and is either collected as literals or kept
as a small table joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_small
from .ranking import block_rank
from .sampling import DEFAULT_SEED, fold_ids

LOG_COLUMNS = ("price", "n_reviews")
LINEAR_COLUMNS = ("n_photos", "n_colors", "title_len")
NUMERIC_COLUMNS = ("price", "n_reviews", "n_photos", "n_colors", "title_len")


def _train(df: DataFrame, split: str = "split") -> DataFrame:
    return df.filter(F.col(split) == "train")


def _value(c: str, log_cols: Sequence[str]):
    return F.log1p(F.col(c).cast("double")) if c in log_cols else F.col(c).cast("double")


def standardize(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, log_cols: Sequence[str] = LOG_COLUMNS,
                split: str = "split") -> DataFrame:
    """``z_<col>`` = (v - mean) / sd with train mean and population sd; v = ln(1 + x) for log columns.

    A deviation of 0 is replaced by 1.
    """
    aggs = []
    for c in cols:
        v = _value(c, log_cols)
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    st = _train(df, split).agg(*aggs).first()
    out = df
    for c in cols:
        m = st[f"m_{c}"] if st[f"m_{c}"] is not None else 0.0
        s = st[f"s_{c}"]
        s = 1.0 if (s is None or s == 0) else s
        out = out.withColumn(f"z_{c}", (_value(c, log_cols) - F.lit(m)) / F.lit(s))
    return out


def train_levels(df: DataFrame, col: str, split: str = "split", out: str = "idx") -> DataFrame:
    """Distinct train values numbered 1..n in code-point order; only values with the same first letters share a task."""
    levels = _train(df, split).select(col).distinct().filter(F.col(col).isNotNull())
    ranked = block_rank(levels.withColumn("_start", F.substring(col, 1, 3)), [], ["_start"], [col], out=out)
    return ranked.select(col, F.col(out).cast("int").alias(out))


def one_hot(df: DataFrame, col: str = "category", split: str = "split", out: str = "onehot") -> DataFrame:
    """One 0/1 element per train level, none dropped; unseen values give all zeros."""
    n = train_levels(df, col, split).count()
    places = F.sequence(F.lit(1), F.lit(n)) if n else F.array().cast("array<int>")
    return index_category(df, col, split, "_place").withColumn(
        out, F.transform(places, lambda i: (i == F.col("_place")).cast("double"))).drop("_place")


def target_encode(df: DataFrame, col: str = "brand", y: str = "rating", k: int = 5, seed: int = DEFAULT_SEED,
                  split: str = "split", key: Sequence[str] = ("nmId",), out: str = "brand_enc",
                  out_of_fold: bool = True) -> DataFrame:
    """Shrunken mean target per value: out-of-fold for train rows, all train rows otherwise.

    enc = l m_b + (1 - l) m with l = n_b v / (n_b v + v_b) (population
    variances, over the fitting rows); the global mean m when l is
    undefined or the value is absent from the fitting rows.  Train rows are
    dealt into k near-equal seeded folds; without ``out_of_fold`` they are
    encoded like the others, from all train rows.  Sums are taken of y minus the
    train mean, which keeps the variances accurate.
    """
    train = fold_ids(_train(df, split), k, key, seed, out="fold")
    shift = train.agg(F.avg(y)).first()[0] or 0.0
    t = train.select(col, "fold", (F.col(y) - F.lit(shift)).alias("_y"))
    stats = [F.count(F.lit(1)).alias("n"), F.sum("_y").alias("s"), F.sum(F.col("_y") * F.col("_y")).alias("q")]
    by_fold = {r["fold"]: (r["n"], r["s"], r["q"]) for r in t.groupBy("fold").agg(*stats).collect()}
    N = sum(v[0] for v in by_fold.values())
    S = sum(v[1] for v in by_fold.values())
    Q = sum(v[2] for v in by_fold.values())
    bf = t.groupBy(col, "fold").agg(*stats)
    b = bf.groupBy(col).agg(F.sum("n").alias("bn"), F.sum("s").alias("bs"), F.sum("q").alias("bq"))
    bf = bf.select(col, "fold", F.col("n").alias("fn"), F.col("s").alias("fs"), F.col("q").alias("fq"))

    rows = df.join(train.select(*key, "fold"), list(key), "left")
    rows = rows.join(b, col, "left").join(bf, [col, "fold"], "left")

    def fold_lit(i: int, which: int):
        return F.lit(float(by_fold.get(i, (0, 0.0, 0.0))[which]))

    fold_n = F.lit(0.0)
    fold_s = F.lit(0.0)
    fold_q = F.lit(0.0)
    for i in range(k):
        hit = F.col("fold") == i
        fold_n = F.when(hit, fold_lit(i, 0)).otherwise(fold_n)
        fold_s = F.when(hit, fold_lit(i, 1)).otherwise(fold_s)
        fold_q = F.when(hit, fold_lit(i, 2)).otherwise(fold_q)
    is_train = F.col("fold").isNotNull() & F.lit(out_of_fold)
    n_fit = F.lit(float(N)) - F.when(is_train, fold_n).otherwise(0.0)
    s_fit = F.lit(float(S)) - F.when(is_train, fold_s).otherwise(0.0)
    q_fit = F.lit(float(Q)) - F.when(is_train, fold_q).otherwise(0.0)
    nb = F.coalesce("bn", F.lit(0)).cast("double") - F.when(is_train, F.coalesce("fn", F.lit(0))).otherwise(0)
    sb = F.coalesce("bs", F.lit(0.0)) - F.when(is_train, F.coalesce("fs", F.lit(0.0))).otherwise(0.0)
    qb = F.coalesce("bq", F.lit(0.0)) - F.when(is_train, F.coalesce("fq", F.lit(0.0))).otherwise(0.0)
    rows = rows.select(
        "*",
        F.when(n_fit > 0, s_fit / n_fit).alias("_m"),
        F.when(n_fit > 0, F.greatest(q_fit / n_fit - (s_fit / n_fit) * (s_fit / n_fit), F.lit(0.0))).alias("_v"),
        nb.alias("_nb"),
        F.when(nb > 0, sb / nb).alias("_mb"),
        F.when(nb > 0, F.greatest(qb / nb - (sb / nb) * (sb / nb), F.lit(0.0))).alias("_vb"),
    )
    denom = F.col("_nb") * F.col("_v") + F.col("_vb")
    lam = F.when((F.col("_nb") > 0) & (denom > 0), F.col("_nb") * F.col("_v") / denom)
    enc = F.when(lam.isNull(), F.col("_m")).otherwise(lam * F.col("_mb") + (1 - lam) * F.col("_m"))
    rows = rows.withColumn(out, F.coalesce(enc + F.lit(shift), F.lit(shift)))
    return rows.drop("bn", "bs", "bq", "fn", "fs", "fq", "_m", "_v", "_nb", "_mb", "_vb")


def index_category(df: DataFrame, col: str = "brand", split: str = "split", out: str = "brand_idx") -> DataFrame:
    """Train values numbered 1..n in code-point order; unseen values 0."""
    return join_small(df, train_levels(df, col, split, out), col, "left").withColumn(out, F.coalesce(out, F.lit(0)).cast("int"))


def tabular_features(df: DataFrame, seed: int = DEFAULT_SEED, split: str = "split",
                     keep: Sequence[str] = (), out_of_fold: bool = True) -> DataFrame:
    """Feature arrays per product: five z-scores, the category one-hot, then the brand encoding.

    ``features_no_brand`` drops the last element; ``label`` is the rating.
    """
    z = standardize(df, split=split)
    z = one_hot(z, split=split)
    z = target_encode(z, seed=seed, split=split, out_of_fold=out_of_fold)
    zs = F.array(*[F.col(f"z_{c}") for c in NUMERIC_COLUMNS])
    return z.select(
        "nmId", split, *keep,
        F.concat(zs, F.col("onehot"), F.array(F.col("brand_enc"))).alias("features"),
        F.concat(zs, F.col("onehot")).alias("features_no_brand"),
        F.col("rating").alias("label"),
    )
