"""What buyers complain about: products whose marks fell, and complaints that the aspect lexicon misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_small
from .ranking import block_rank
from .reviews import ASPECT_COLUMNS, ASPECTS, NEGATIVE_MAX_MARK, lemmatize_tokens
from .text_features import KEY

NO_COMPLAINT = "—"
LONGEST_TERM = 3


def rating_breaks(reviews: DataFrame, months: DataFrame) -> DataFrame:
    """Products whose marks fell, since when, and the complaint that grew most with it; `priority` 1 is the clearest fall.

    `months` (file, line_no, month) dates the reviews; those without a month are left out. Every month of a product but its
    first parts its reviews in two. The part before must have the higher mean mark, and the month with the greatest
    difference between the parts' sums of squares counts, the earliest of equal ones. Reviews are counted by month first, so
    a product's window holds one row for each of its months.
    """
    dated = reviews.join(months.filter("month is not null").dropDuplicates(KEY), KEY)
    counts = {"n": F.count("*"), "marks": F.sum("mark")} | {
        c: F.count_if((F.col("mark") <= NEGATIVE_MAX_MARK) & F.col(c)) for c in ASPECT_COLUMNS}
    monthly = dated.groupBy("nmId", "month").agg(*[total.alias(c) for c, total in counts.items()])
    own = Window.partitionBy("nmId")
    earlier = own.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    b, a = F.col("before"), F.col("after")
    cuts = monthly.select("nmId", "month", F.struct(*[F.sum(c).over(earlier).alias(c) for c in counts]).alias("before"),
                          F.struct(*[F.sum(c).over(own).alias(c) for c in counts]).alias("after"))
    cuts = cuts.withColumn("after", F.struct(*[(a[c] - b[c]).alias(c) for c in counts])).filter(b["marks"] * a["n"] > a["marks"] * b["n"])
    means = b["marks"] / b["n"], a["marks"] / a["n"]
    strength = F.round((means[0] - means[1]) ** 2 * b["n"] * a["n"] / (b["n"] + a["n"]), 6)
    best = cuts.groupBy("nmId").agg(F.min(F.struct((-strength).alias("rank"), "month", "before", "after")).alias("cut")).select(
        "nmId", "cut.*", (-F.col("cut.rank")).alias("strength"))
    rises = F.array_max(F.array(*[
        F.struct(F.round(a[c] / a["n"] - b[c] / b["n"], 6).alias("rise"), F.lit(-i).alias("order"), F.lit(name).alias("aspect"))
        for i, (c, name) in enumerate(zip(ASPECT_COLUMNS, ASPECTS))]))
    # blocks of similar strength, so that no task orders all products
    block = F.coalesce(F.floor(-200 * F.ln("strength")), F.lit(1 << 40))
    ranked = block_rank(best.withColumn("_block", block), [], ["_block"], ["rank", "nmId"], out="priority")
    return ranked.select("nmId", F.col("month").alias("since"), b["n"].alias("n_before"), a["n"].alias("n_after"),
                         means[0].alias("mean_before"), means[1].alias("mean_after"), "strength",
                         F.when(rises["rise"] > 0, rises["aspect"]).otherwise(NO_COMPLAINT).alias("complaint"),
                         F.col("priority").cast("int").alias("priority"))


def _terms(words: Column) -> Column:
    """The distinct runs of one to three words, each as an array."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.slice(words, i, F.lit(n)))).otherwise(F.array())

    return F.array_distinct(F.concat(*[runs(n) for n in range(1, LONGEST_TERM + 1)]))


def missed_complaints(reviews: DataFrame, forms: DataFrame, top: int = 15) -> DataFrame:
    """Per category, the terms that set negative reviews without a known aspect apart from reviews with the highest mark.

    A term is one to three consecutive lemmas. Its score is the log-likelihood ratio of its numbers of reviews in both
    groups. A term that only occurs as part of a longer one gives way to it. Categories without reviews of either group have
    no rows.
    """
    missed = (F.col("mark") <= NEGATIVE_MAX_MARK) & ~F.greatest(*ASPECT_COLUMNS)
    used = reviews.filter(missed | (F.col("mark") == 5)).select(*KEY, "category", missed.alias("missed"), "text_norm")
    sizes = used.groupBy("category").agg(F.count_if("missed").alias("all_missed"), F.count_if(~F.col("missed")).alias("all_praise")).filter(
        "all_missed > 0 and all_praise > 0")
    lemmas = lemmatize_tokens(used, forms).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("found"))
    terms = used.drop("text_norm").join(lemmas, KEY).select("category", "missed", F.explode(_terms(F.col("found.lemma"))).alias("words"))
    counts = terms.groupBy("category", "words").agg(
        F.count_if("missed").alias("n_missed"), F.count_if(~F.col("missed")).alias("n_praise")).filter("n_missed > 0")
    # a longer term has at most the counts of its parts, so the parts that are one word shorter tell of all shorter ones
    n = F.size("words")
    within = counts.filter(n > 1).select("category", F.explode(F.array(
        F.slice("words", F.lit(1), n - 1), F.slice("words", F.lit(2), n - 1))).alias("words"), "n_missed", "n_praise")
    whole = counts.join(within, ["category", "words", "n_missed", "n_praise"], "left_anti")
    c = join_small(whole, sizes, "category").filter(F.col("n_missed") * F.col("all_praise") > F.col("n_praise") * F.col("all_missed"))

    def part(observed: Column, of_term: Column, group: Column) -> Column:
        expected = of_term * group / (F.col("all_missed") + F.col("all_praise"))
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    held, everyone = F.col("n_missed") + F.col("n_praise"), F.col("all_missed") + F.col("all_praise")
    score = sum((part(F.col(f"n_{g}"), held, F.col(f"all_{g}"))
                 + part(F.col(f"all_{g}") - F.col(f"n_{g}"), everyone - held, F.col(f"all_{g}")) for g in ("missed", "praise")), F.lit(0.0))
    scored = c.select("category", F.array_join("words", " ").alias("term"), "n_missed", "n_praise", F.round(2 * score, 6).alias("score"))
    best = Window.partitionBy("category").orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "category", "rank", "term", "n_missed", "n_praise", "score")
