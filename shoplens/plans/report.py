"""The flagship report: which reviewed products are at risk, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import models, profile


def risk_report(split_cat: DataFrame, tabular: DataFrame, clean_rev: DataFrame, k: int = 10,
                model=None) -> DataFrame:
    """Score every clean product, keep reviewed ones, list the k lowest predictions.

    The regressor (default: boosted stumps on the train-fitted features, drawn
    towards the mean as far as held-out train rows advise) is fitted on train
    rows only.  Candidates are a semi-join to the clean reviews; the top-k is a distributed take-ordered; the main complaint is one grouped
    aggregate over the reviews, joined to the k rows only.
    """
    model = model or models.fit_gbt(tabular)
    scored = models.score(tabular, model).select("nmId", "pred")
    cands = scored.join(clean_rev.select("nmId").distinct(), "nmId", "left_semi")
    top = cands.orderBy("pred", "nmId").limit(k).withColumn("pred_rating", F.round("pred", 3))
    info = split_cat.select("nmId", "category", "brand", "n_reviews", "rating", "split")
    complaint = profile.main_complaint(clean_rev.join(F.broadcast(top.select("nmId")), "nmId", "left_semi"))
    out = F.broadcast(top).join(info, "nmId").join(complaint.select("nmId", "main_complaint", "n_negative"), "nmId", "left")
    return out.select("nmId", "category", "brand", "n_reviews", "rating", "pred_rating", "main_complaint",
                      F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"), "split")
