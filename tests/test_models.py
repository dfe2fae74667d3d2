import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import models
from shoplens.operators.boosting import BoostedStumps, fit_stumps
from shoplens.operators.importance import attribute_parts
from shoplens.operators.text_models import nmf
from shoplens.plans.stages import stages_for


def _test_rmse(df):
    return df.filter("split = 'test'").agg(F.sqrt(F.avg((F.col("pred") - F.col("label")) ** 2))).first()[0]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_tree_models_beat_the_mean_on_new_products(spark, data_root, size):
    st = stages_for(spark, os.path.join(data_root, size))
    mean = st.tabular.filter("split = 'train'").agg(F.avg("label")).first()[0]
    baseline = _test_rmse(st.tabular.withColumn("pred", F.lit(mean)))
    assert _test_rmse(models.score(st.tabular, models.fit_gbt(st.tabular, seed=st.seed))) < baseline
    assert _test_rmse(models.score(st.tabular, models.fit_forest(st.tabular, seed=st.seed))) < baseline


def test_one_pass_boosting_equals_boosting_row_by_row(spark):
    """Against stumps fitted on the rows themselves, round by round; factor 1 as the signal is strong."""
    rng = np.random.default_rng(4)
    x = np.round(rng.random((400, 3)) * 40)
    y = np.where(x[:, 0] > 20, 2.0, 0.0) + x[:, 1] / 20
    df = spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))], "nmId long, features array<double>, label double")
    model = fit_stumps(df, rounds=30)
    pred = np.full(400, y.mean())
    for _ in range(30):
        rest, best = y - pred, (0, None)
        for j in range(3):
            for edge in np.unique(x[:, j])[:-1]:
                low = x[:, j] <= edge
                if min(low.sum(), (~low).sum()) >= 20:
                    gain = rest[low].sum() ** 2 / low.sum() + rest[~low].sum() ** 2 / (~low).sum()
                    best = max(best, (gain, (j, edge)), key=lambda b: b[0])
        low = x[:, best[1][0]] <= best[1][1]
        pred += 0.1 * np.where(low, rest[low].mean(), rest[~low].mean())
    got = [r["p"] for r in df.select("nmId", model.predict_column().alias("p")).orderBy("nmId").collect()]
    assert np.allclose(got, pred, atol=1e-5)


def test_saved_boosting_and_parts_add_up(spark, data_root, tmp_path):
    st = stages_for(spark, os.path.join(data_root, "sf0.01"))
    model = models.fit_gbt(st.tabular, seed=st.seed)
    model.save(spark, str(tmp_path / "model"))
    assert BoostedStumps.load(spark, str(tmp_path / "model")) == model
    rows = attribute_parts(st.split_catalog, model, st.seed).join(st.split_catalog.select("nmId", "split"), "nmId").toPandas()
    parts = [c for c in rows if c.startswith("by_")]
    assert len(parts) == 7 and np.allclose(rows["base_rating"] + rows[parts].sum(axis=1), rows["pred_rating"])
    train = rows[rows["split"] == "train"]
    assert np.allclose(train[parts].mean(), 0) and np.isclose(train["pred_rating"].mean(), rows["base_rating"][0])


def test_five_topics_fit_better_than_one(spark):
    rows = [("f", i, [t, t + 5], [0.8, 0.6]) for i in range(200) for t in [i % 5]]
    df = spark.createDataFrame(rows, "file string, line_no long, idx array<int>, val array<double>")
    (topics, error), (_, single) = nmf(df, 10, 5), nmf(df, 10, 1)
    assert error < 0.5 * single
    assert topics.shape == (5, 10) and (topics >= 0).all()
