import numpy as np
import pytest

from shoplens.operators.networks import Network, Weights, _activate, fit_networks, score_network


@pytest.mark.parametrize("net", [Network("plain", (5, 4)), Network("normalised", (5, 4), "gelu", dropout=0.3, batch_norm=True)])
def test_slopes_match_small_changes_of_the_weights(net):
    rng = np.random.default_rng(0)
    x, brand, y = rng.normal(size=(20, 3)), np.zeros(20, int), rng.normal(size=20)
    weights = Weights(net, 3, 0)
    weights.flat[:] = start = weights.start(0.3, 1) + rng.normal(size=len(weights.flat)) * 0.1

    def loss(i, change):
        weights.flat[:] = start
        weights.flat[i] += change
        return np.mean((weights.predict(x, brand, [], np.random.default_rng(1)) - y) ** 2)

    expected = [(loss(i, 1e-5) - loss(i, -1e-5)) / 2e-5 for i in range(len(start))]
    weights.flat[:] = start
    np.testing.assert_allclose(weights.slopes(x, brand, y, Weights(net, 3, 0), np.random.default_rng(1)), expected, atol=1e-6)


def test_a_network_learns_a_curve_and_keeps_its_best_epoch(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(-2, 2, 3000)
    rows = [(i, "val" if i % 5 == 0 else "train", [float(v)], [float(v)], 0, float(abs(v))) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "nmId long, split string, features array<double>, features_no_brand array<double>, "
                                     "brand_idx int, label double")
    fit, = fit_networks(df, [Network("small", (16,), lr=0.01)], max_epochs=12)
    assert fit.best[1] == min(e[1] for e in fit.epochs) < 0.15
    val = score_network(df.filter("split = 'val'"), fit).toPandas()
    assert np.sqrt(np.mean((val["pred"] - val["label"]) ** 2)) == pytest.approx(fit.best[1])


def test_rating_selection_compares_and_logs_tuned_networks(spark, data_root, tmp_path):
    from shoplens.plans import jobs

    before = spark.conf.get("shoplens.output.dir")
    spark.conf.set("shoplens.output.dir", str(tmp_path))
    try:
        rows = jobs.rating_model_selection(spark, f"{data_root}/sf0.001").collect()
        log, = tmp_path.rglob("run_log")
        logged = {r.run for r in spark.read.parquet(str(log)).collect()}
    finally:
        spark.conf.set("shoplens.output.dir", before)
    assert {"mean_baseline", "ridge", "hist_boosting", "random_forest", "mlp_small"} < {r.run for r in rows}
    assert logged == {r.run for r in rows} | {"final_test"}
    best, = [r for r in rows if r.selected]
    assert best.val_rmse == min(r.val_rmse for r in rows) and [r for r in rows if r.test_rmse is not None] == [best]


@pytest.mark.parametrize("kind", ["relu", "gelu", "selu"])
def test_slopes_of_activations(kind):
    z = np.array([-3.0, -0.5, 0.3, 2.0])
    above, below = (_activate(z + d, kind)[0] for d in (1e-6, -1e-6))
    assert np.allclose((above - below) / 2e-6, _activate(z, kind)[1], atol=1e-4)
    with pytest.raises(ValueError):
        _activate(z, "unknown")
