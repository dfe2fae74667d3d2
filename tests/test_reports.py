"""Metrics, report aggregates and encodings against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators.features import index_category, one_hot
from shoplens.operators.metrics import classification_report, confusion_matrix, macro_f1, regression_metrics
from shoplens.operators.profile import main_complaint, rating_box_stats, threshold_share
from shoplens.operators.reviews import ASPECTS


def test_regression_metrics(spark):
    df = spark.createDataFrame([("val", 4.0, 1.0), ("val", 4.0, 8.0), ("test", 5.0, 5.0)], "split string, rating double, pred double")
    got = {r.split: (r.n, r.rmse, r.mae) for r in regression_metrics(df).collect()}
    assert got == {"val": (2, pytest.approx(12.5**0.5), 3.5), "test": (1, 0.0, 0.0)}


def test_classifier_metrics(spark):
    df = spark.createDataFrame([("test", 1, 1), ("test", 1, 5), ("test", 5, 5), ("test", 5, 5)], "split string, mark int, pred int")
    cells = {(r.mark, r.pred): (r.n, r.share) for r in confusion_matrix(df).collect()}
    assert len(cells) == 25 and cells[1, 5] == (1, 0.5) and cells[5, 5] == (2, 1.0) and cells[2, 2] == (0, None)
    report = {r.label: (r.precision, r.recall, r.f1, r.support) for r in classification_report(df).collect()}
    assert report["1"] == pytest.approx((1, 1 / 2, 2 / 3, 2)) and report["5"] == pytest.approx((2 / 3, 1, 4 / 5, 2))
    assert report["accuracy"][0] == 0.75
    assert macro_f1(df).first().macro_f1 == pytest.approx((2 / 3 + 4 / 5) / 2)


def test_predictions_are_made_once_for_a_score(spark):
    made = spark.sparkContext.accumulator(0)

    def predict(mark: int) -> int:
        made.add(1)
        return mark

    df = spark.range(20).selectExpr("'val' as split", "cast(id % 5 + 1 as int) as mark")
    assert macro_f1(df.withColumn("pred", F.udf(predict, "int")("mark"))).first().macro_f1 == 1.0
    assert made.value == 20


def test_box_stats_and_threshold(spark):
    df = spark.createDataFrame([("a", x) for x in (1.0, 4.0, 4.25, 4.5, 4.75)], "category string, rating double")
    assert tuple(rating_box_stats(df).first()) == ("a", 4.0, 4.25, 4.5, 4.0, 4.75, 1)
    assert threshold_share(df).first().pct == 60.0


def test_main_complaint_prefers_negatives_and_earlier_aspects(spark):
    def row(product, mark, *named):
        return (product, mark, *(a in named for a in ASPECTS))

    rows = [row(1, 1, "size", "price"), row(1, 5, "price"), row(2, 5, "quality"), row(3, 2)]
    df = spark.createDataFrame(rows, "nmId long, mark int, " + ", ".join(f"aspect_{a} boolean" for a in ASPECTS))
    got = {r.nmId: (r.main_complaint, r.n_negative, r.n_base) for r in main_complaint(df).collect()}
    assert got == {1: ("size", 1, 1), 2: ("quality", 0, 1), 3: ("—", 1, 1)}


def test_encodings_learn_from_train_rows_only(spark):
    rows = [(1, "b", "train"), (2, "a", "train"), (3, "c", "test"), (4, None, "train"), (5, "b", "val")]
    df = spark.createDataFrame(rows, "id int, brand string, split string")
    assert {r.id: r.brand_idx for r in index_category(df).collect()} == {1: 2, 2: 1, 3: 0, 4: 0, 5: 2}
    assert {r.id: r.onehot for r in one_hot(df, "brand").collect()} == {1: [0, 1], 2: [1, 0], 3: [0, 0], 4: [0, 0], 5: [0, 1]}
