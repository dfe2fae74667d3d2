"""Evaluation of rating regressors and review-mark classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = (1, 2, 3, 4, 5)


def regression_metrics(df: DataFrame, y: str = "rating", pred: str = "pred", by: str = "split") -> DataFrame:
    """n, RMSE and MAE per group."""
    e = F.col(pred) - F.col(y)
    return df.groupBy(by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                              F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))


def _label_grid(spark, labels: Sequence[int]) -> DataFrame:
    arr = F.array(*[F.lit(int(x)) for x in labels])
    return spark.range(1).select(F.explode(arr).alias("mark")).select(
        "mark", F.explode(arr).alias("pred"))


def confusion_matrix(df: DataFrame, y: str = "mark", pred: str = "pred", labels: Sequence[int] = MARKS) -> DataFrame:
    """Counts for every (true, predicted) pair of labels and shares of the true class."""
    c = df.groupBy(F.col(y).alias("mark"), F.col(pred).alias("pred")).agg(F.count(F.lit(1)).alias("n"))
    g = _label_grid(df.sparkSession, labels).join(c, ["mark", "pred"], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint"))
    per_true = Window.partitionBy("mark")
    tot = F.sum("n").over(per_true)
    return g.withColumn("share", F.when(tot > 0, F.col("n") / tot))


def per_label_scores(df: DataFrame, y: str = "mark", pred: str = "pred", by: Sequence[str] = ()) -> DataFrame:
    """Per label present in truth or prediction: tp, support, predicted, precision, recall, f1."""
    by = list(by)
    # Both sides are sums of these few counts, so the rows are predicted and read once.
    pairs = df.groupBy(*by, F.col(y).alias("_true"), F.col(pred).alias("_pred")).agg(F.count(F.lit(1)).alias("_n"))
    hits = F.when(F.col("_true") == F.col("_pred"), F.col("_n")).otherwise(0)
    truth = pairs.groupBy(*by, F.col("_true").alias("label")).agg(F.sum("_n").alias("support"), F.sum(hits).alias("tp"))
    guess = pairs.groupBy(*by, F.col("_pred").alias("label")).agg(F.sum("_n").alias("predicted"))
    s = truth.join(guess, by + ["label"], "full").fillna(0, ["support", "tp", "predicted"])
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    s = s.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return s.withColumn("f1", f1)


def classification_report(df: DataFrame, y: str = "mark", pred: str = "pred") -> DataFrame:
    """Per-label precision, recall, F1 and support; accuracy; macro and weighted averages."""
    s = per_label_scores(df, y, pred).cache()
    labels = s.select(F.col("label").cast("string").alias("label"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"))
    n = F.sum("support")
    acc = s.agg((F.sum("tp") / n).alias("a"), n.alias("n")).select(
        F.lit("accuracy").alias("label"), F.col("a").alias("precision"), F.col("a").alias("recall"),
        F.col("a").alias("f1"), F.col("n").cast("bigint").alias("support"))
    macro = s.agg(F.avg("precision"), F.avg("recall"), F.avg("f1"), n).toDF("precision", "recall", "f1", "support") \
        .select(F.lit("macro avg").alias("label"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    weighted = s.agg(*[(F.sum(F.col(m) * F.col("support")) / n).alias(m) for m in ("precision", "recall", "f1")],
                     n.alias("support")).select(F.lit("weighted avg").alias("label"), "precision", "recall", "f1",
                                                F.col("support").cast("bigint"))
    return labels.unionByName(acc).unionByName(macro).unionByName(weighted)


def macro_f1(df: DataFrame, y: str = "mark", pred: str = "pred", by: str = "split") -> DataFrame:
    """Mean per-label F1 per group over labels in truth or prediction; undefined F1 counts 0."""
    s = per_label_scores(df, y, pred, [by])
    return s.groupBy(by).agg(F.avg("f1").alias("macro_f1"))
