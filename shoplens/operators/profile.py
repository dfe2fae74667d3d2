"""Profiles of the catalog and the reviews: counts, shares, bins, quantiles.

All are single grouped aggregations; bin and label grids are generated
with ``sequence`` so zero counts appear without any driver-side loop.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .reviews import ASPECTS, NEGATIVE_MAX_MARK

MARKS = (1, 2, 3, 4, 5)
EM_DASH = "—"


def _aspect_stack(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., aspect, ord, flag) rows: one per review and aspect."""
    pairs = F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.lit(i + 1).alias("ord"), F.col(f"aspect_{a}").alias("flag"))
        for i, a in enumerate(ASPECTS)
    ])
    return df.select(*keep, F.inline(pairs))


# ---------------------------------------------------------------- snapshots

def catalog_snapshot(catalog: DataFrame) -> DataFrame:
    """Counts overall (category null) and per category, mean positive rating, median price."""
    g = catalog.rollup("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.round(F.avg(F.when(F.col("rating") > 0, F.col("rating"))), 3).alias("mean_rating"),
        F.round(F.median("price"), 2).alias("median_price"),
        F.grouping("category").alias("_g"),
    )
    return g.select("category", "n_products", "mean_rating", "median_price")


def review_snapshot(reviews: DataFrame) -> DataFrame:
    """Review counts overall, per mark and per category, as (dimension, value, n)."""
    g = reviews.groupingSets([[], ["mark"], ["category"]], "mark", "category").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id("mark", "category").alias("_gid"))
    dim = F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "mark").otherwise("category")
    value = F.when(F.col("_gid") == 1, F.col("mark").cast("string")).when(F.col("_gid") == 2, F.col("category"))
    return g.select(dim.alias("dimension"), value.alias("value"), F.col("n").cast("bigint").alias("n"))


def review_funnel(matched: DataFrame, usable: DataFrame, cap: int) -> DataFrame:
    """Per mark 1..5: lines matched by id (same in every row), usable rows and sampled rows."""
    n_matched = matched.agg(F.count(F.lit(1)).alias("matched"))
    per_mark = usable.groupBy("mark").agg(F.count(F.lit(1)).alias("usable"))
    grid = matched.sparkSession.range(1, 6).select(F.col("id").cast("int").alias("mark"))
    m = n_matched.first()["matched"]
    rows = grid.join(per_mark, "mark", "left").select(
        "mark", F.lit(m).cast("bigint").alias("matched"),
        F.coalesce("usable", F.lit(0)).cast("bigint").alias("usable"))
    return rows.withColumn("sampled", F.least("usable", F.lit(cap)).cast("bigint"))


# ---------------------------------------------------------------- classes

def class_weights(train: DataFrame, label: str = "mark", k: int = 5) -> DataFrame:
    """Balanced weights n / (k n_c) rounded to 4 places; k is configured."""
    c = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_train"))
    total = Window.partitionBy(F.lit(0))
    return c.select(label, F.col("n_train").cast("bigint").alias("n_train"),
                    F.round(F.sum("n_train").over(total) / (F.lit(k) * F.col("n_train")), 4).alias("weight"))


def class_distribution(df: DataFrame, label: str = "mark", by: str = "split") -> DataFrame:
    """Count and share (4 places) of each label within each split."""
    c = df.groupBy(by, label).agg(F.count(F.lit(1)).alias("n"))
    per = Window.partitionBy(by)
    return c.select(by, label, F.col("n").cast("bigint").alias("n"),
                    F.round(F.col("n") / F.sum("n").over(per), 4).alias("share"))


# ---------------------------------------------------------------- bins

def histogram(df: DataFrame, value: Column, edges: Sequence[float], by: str | None = None,
              categories: DataFrame | None = None) -> DataFrame:
    """Counts in bins [e_i, e_(i+1)), the last bin closed; values outside are left out.

    Edges are few and fixed, so the bin index is a chain of comparisons in
    generated code.  Zero bins are produced from a generated grid.
    """
    edges = list(edges)
    nb = len(edges) - 1
    v = value
    b = F.lit(None).cast("int")
    for i in range(nb - 1, -1, -1):
        upper = (v <= F.lit(edges[i + 1])) if i == nb - 1 else (v < F.lit(edges[i + 1]))
        b = F.when((v >= F.lit(edges[i])) & upper, F.lit(i)).otherwise(b)
    keys = [by] if by else []
    counts = df.select(*keys, b.alias("bin")).filter(F.col("bin").isNotNull()).groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("n"))
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    bins = F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("bin")
    if by:
        grid = (categories if categories is not None else df).select(by).distinct().select(by, bins)
    else:
        grid = df.sparkSession.range(1).select(bins)
    grid = grid.select(*keys, F.col("bin").cast("int").alias("bin"),
                       F.element_at(edge_arr, F.col("bin") + 1).alias("lo"),
                       F.element_at(edge_arr, F.col("bin") + 2).alias("hi"))
    out = grid.join(counts, keys + ["bin"], "left")
    return out.select(*keys, "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def linear_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width edges, each the double nearest to the exact rational edge."""
    a, b = Fraction(str(lo)), Fraction(str(hi))
    return [float(a + (b - a) * i / bins) for i in range(bins + 1)]


def geometric_edges(lo: float, hi: float, n_edges: int) -> list[float]:
    return [lo * (hi / lo) ** (i / (n_edges - 1)) for i in range(n_edges)]


def rating_histogram(catalog: DataFrame) -> DataFrame:
    """40 equal-width bins of rating over [1, 5]."""
    return histogram(catalog, F.col("rating"), linear_edges(1, 5, 40))


def price_histogram_by_category(catalog: DataFrame) -> DataFrame:
    """Per category, 39 geometric price bins from 50 to 10000."""
    return histogram(catalog, F.col("price"), geometric_edges(50.0, 10000.0, 40), by="category")


def review_count_histogram(catalog: DataFrame) -> DataFrame:
    """40 equal-width bins of ln(1 + n_reviews) over [0, 13]."""
    return histogram(catalog, F.log1p("n_reviews"), linear_edges(0, 13, 40))


def text_length_histogram(reviews: DataFrame) -> DataFrame:
    """Bins of two words: [0, 2), [2, 4), ..., [96, 98]."""
    return histogram(reviews, F.col("n_words"), linear_edges(0, 98, 49))


# ---------------------------------------------------------------- quantiles

def rating_box_stats(catalog: DataFrame) -> DataFrame:
    """Per category quartiles, 1.5 IQR whiskers and the outlier count."""
    q = catalog.groupBy("category").agg(
        F.percentile("rating", 0.25).alias("q1"), F.percentile("rating", 0.5).alias("median"),
        F.percentile("rating", 0.75).alias("q3"))
    j = catalog.select("category", "rating").join(q, "category")
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    w = j.groupBy("category", "q1", "median", "q3").agg(
        F.min(F.when(F.col("rating") >= lo_fence, F.col("rating"))).alias("whisker_lo"),
        F.max(F.when(F.col("rating") <= hi_fence, F.col("rating"))).alias("whisker_hi"))
    n_out = j.join(w.select("category", "whisker_lo", "whisker_hi"), "category").groupBy("category").agg(
        F.count_if((F.col("rating") < F.col("whisker_lo")) | (F.col("rating") > F.col("whisker_hi"))).alias("n_outliers"))
    return w.join(n_out, "category").select("category", "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                            F.col("n_outliers").cast("bigint"))


def threshold_share(catalog: DataFrame, t: float = 4.5) -> DataFrame:
    """Percent of products rated below t, 1 place; null when there are none."""
    return catalog.agg(F.round(100 * F.avg((F.col("rating") < t).cast("double")), 1).alias("pct")).select(
        F.lit(float(t)).alias("threshold"), "pct")


def price_median_by_category(catalog: DataFrame) -> DataFrame:
    """Interpolated median price per category."""
    return catalog.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.median("price").alias("median_price"))


def text_length_quantiles(reviews: DataFrame) -> DataFrame:
    """p50, p95, p99 of n_words, interpolated, truncated to integers."""
    p = F.percentile("n_words", [0.5, 0.95, 0.99])
    return reviews.agg(p.alias("q")).select(*[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def negative_positive_length(reviews: DataFrame) -> DataFrame:
    """Median word count of negative (mark 1-2) against top-mark (5) reviews."""
    grp = F.when(F.col("mark") <= NEGATIVE_MAX_MARK, "negative").when(F.col("mark") == 5, "positive")
    g = reviews.select(grp.alias("group"), "n_words").filter(F.col("group").isNotNull()).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.median("n_words").alias("m"))
    grid = reviews.sparkSession.createDataFrame([("negative",), ("positive",)], "group string")
    return grid.join(g, "group", "left").select(
        "group", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("m").cast("bigint").alias("median_words"))


def approx_length_quantiles(lengths: DataFrame, col: str = "length",
                            probs: Sequence[float] = (0.5, 0.9, 0.95, 0.99), rel_error: float = 0.005) -> DataFrame:
    """Approximate quantiles of a length column within ``rel_error`` of n in rank.

    Uses Spark's mergeable quantile sketch (``percentile_approx``): one
    pass, partial sketches per task, no sort.  The accuracy parameter is
    1 / rel_error; the returned values are observed lengths.
    """
    acc = int(math.ceil(1.0 / rel_error))
    q = lengths.agg(F.percentile_approx(col, list(probs), acc).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                          F.col("q").cast("array<bigint>").alias("value"))))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair: population covariance over population deviations.

    One aggregation computes every moment; r is null when a column is
    constant (its deviation is 0).
    """
    cols = list(cols)
    aggs = []
    for x in cols:
        aggs.append(F.stddev_pop(x).alias(f"sd__{x}"))
        for y in cols:
            aggs.append(F.covar_pop(x, y).alias(f"cov__{x}__{y}"))
    m = df.agg(*aggs)
    pairs = []
    for x in cols:
        for y in cols:
            sd = F.col(f"sd__{x}") * F.col(f"sd__{y}")
            r = F.when(sd > 0, F.col(f"cov__{x}__{y}") / sd)
            if x == y:
                r = F.when(F.col(f"sd__{x}") > 0, F.lit(1.0))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.cast("double").alias("r")))
    return m.select(F.inline(F.array(*pairs)))


# ---------------------------------------------------------------- aspects

def aspect_share_by_mark(reviews: DataFrame) -> DataFrame:
    """Per (mark, aspect): reviews of the mark and percent flagged (unrounded)."""
    s = _aspect_stack(reviews, ["mark"])
    return s.groupBy("mark", "aspect").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), (100 * F.avg(F.col("flag").cast("double"))).alias("pct"))


def aspect_share_by_category(reviews: DataFrame) -> DataFrame:
    """Among negatives: per (category, aspect) count and share flagged, 3 places."""
    neg = reviews.filter(F.col("mark") <= NEGATIVE_MAX_MARK)
    s = _aspect_stack(neg, ["category"])
    g = s.groupBy("category", "aspect").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_negative"), F.count_if("flag").cast("bigint").alias("n_aspect"))
    return g.withColumn("share", F.round(F.col("n_aspect") / F.col("n_negative"), 3))


def aspect_coverage(reviews: DataFrame) -> DataFrame:
    """Count of negatives and percent with at least one aspect (null when none)."""
    neg = reviews.filter(F.col("mark") <= NEGATIVE_MAX_MARK)
    any_flag = F.greatest(*[F.col(f"aspect_{a}") for a in ASPECTS])
    return neg.agg(F.count(F.lit(1)).cast("bigint").alias("n_negative"),
                   (100 * F.avg(any_flag.cast("double"))).alias("pct"))


def main_complaint(reviews: DataFrame) -> DataFrame:
    """Per product: the aspect most frequent among its negatives, or all its reviews if none.

    One grouped aggregation counts flags among negatives and among all
    rows; the winner is the max of (count, -order) so ties go to the
    earlier aspect; '—' when every count is zero.
    """
    neg = F.col("mark") <= NEGATIVE_MAX_MARK
    aggs = [F.count(F.lit(1)).alias("n_all"), F.count_if(neg).alias("n_negative")]
    for a in ASPECTS:
        aggs += [F.count_if(neg & F.col(f"aspect_{a}")).alias(f"neg_{a}"), F.count_if(F.col(f"aspect_{a}")).alias(f"all_{a}")]
    g = reviews.groupBy("nmId").agg(*aggs)
    has_neg = F.col("n_negative") > 0
    cands = F.array(*[
        F.struct(F.when(has_neg, F.col(f"neg_{a}")).otherwise(F.col(f"all_{a}")).alias("n"),
                 F.lit(-(i + 1)).alias("o"), F.lit(a).alias("aspect"))
        for i, a in enumerate(ASPECTS)
    ])
    best = F.array_max(cands)
    return g.select(
        "nmId",
        F.when(best["n"] > 0, best["aspect"]).otherwise(F.lit(EM_DASH)).alias("main_complaint"),
        F.col("n_negative").cast("bigint").alias("n_negative"),
        F.when(has_neg, F.col("n_negative")).otherwise(F.col("n_all")).cast("bigint").alias("n_base"),
    )


def aspect_examples(reviews: DataFrame, n: int = 2) -> DataFrame:
    """First n negative reviews by (file, line_no) for each aspect.

    The window is limited to n rows per aspect, which Spark runs as a
    per-task group limit before the shuffle, so only n candidates per task
    and aspect move.
    """
    neg = reviews.filter(F.col("mark") <= NEGATIVE_MAX_MARK)
    s = _aspect_stack(neg.select("file", "line_no", "nmId", "mark", "text", *[f"aspect_{a}" for a in ASPECTS]),
                      ["file", "line_no", "nmId", "mark", "text"]).filter("flag")
    w = Window.partitionBy("aspect").orderBy("file", "line_no")
    r = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return r.select("aspect", F.col("rank").cast("int"), "file", "line_no", "nmId", "mark", "text")


def top_words(reviews: DataFrame, stop_words: DataFrame, marks: Sequence[int] = (1, 5), n: int = 15) -> DataFrame:
    """The n most frequent content words of each of the given marks, ties by the smaller word."""
    from ..functions.text import content_tokens

    r = reviews.filter(F.col("mark").isin(list(marks)))
    t = r.select("mark", F.explode(content_tokens("text_norm")).alias("word"))
    t = t.filter((F.length("word") > 2) & ~F.col("word").rlike("^[0-9]+$"))
    t = t.join(F.broadcast(stop_words.select("word")), "word", "left_anti")
    c = t.groupBy("mark", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("mark").orderBy(F.desc("n"), "word")
    return c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "mark", F.col("rank").cast("int"), "word", F.col("n").cast("bigint"))
