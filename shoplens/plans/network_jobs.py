"""Rating networks and forecasts for unrated products: each job takes (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, metrics, models, networks, reviews
from ..operators.ranking import block_rank
from ..sources import sinks
from .run_records import run_record, write_runs
from .stages import stages_for
from .storage import new_run_dir, stored

DESIGNS = [
    networks.Network("mlp_small"),
    networks.Network("mlp_deep_dropout", (256, 128, 64), dropout=0.2, weight_decay=0.0001),
    networks.Network("mlp_bn_gelu", (128, 64), "gelu", batch_norm=True),
    networks.Network("mlp_brand_emb", (128, 64), dropout=0.1, brand_vectors=True),
]
RATES, DECAYS = (0.0003, 0.001, 0.003), (0.0, 0.0001)
FORECAST_COLUMNS = ("price", "n_photos", "n_colors", "title_len")


def log_runs(spark: SparkSession, fits: list[networks.Fitted], root: str, test: tuple[str, float, float] | None = None,
             others: Sequence[tuple[str, float, float]] = ()) -> None:
    """Write one record per run and one per run and epoch, in the form of the run and epoch logs.

    others: name, validation RMSE and MAE of models that are no networks.
    """
    runs, epochs = [], []
    for fit in fits:
        settings = {k: str(v) for k, v in asdict(fit.net).items() if k != "run"}
        last = fit.epochs[-1]
        runs.append(run_record("rating-tabular", fit.net.run, {
            "val_rmse": last[1], "val_mae": last[2], "best_val_rmse": fit.best[1], "best_val_mae": fit.best[2]}, settings))
        epochs += [(runs[-1][0], e, float(e), runs[-1][3], {"val_rmse": rmse, "val_mae": mae}) for e, rmse, mae in fit.epochs]
    runs += [run_record("rating-tabular", name, {"val_rmse": rmse, "val_mae": mae}) for name, rmse, mae in others]
    if test:
        runs.append(run_record("rating-tabular", "final_test", {"test_rmse": test[1], "test_mae": test[2]}, {"arch": test[0]}))
    write_runs(spark, runs, root)
    sinks.write_table(spark.createDataFrame(epochs, "run_id string, step long, epoch double, logged_at timestamp, "
                                                    "metrics map<string,double>"), f"{root}/epoch_log")


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings predicted by a network with one hidden layer, for every product; its epochs are logged."""
    st = stages_for(spark, data_dir)
    fit, = networks.fit_networks(st.network_rows, DESIGNS[:1], seed=st.seed)
    log_runs(spark, [fit], new_run_dir(spark, "fit_mlp"))
    return networks.score_network(st.network_rows, fit).select("nmId", "split", F.col("label").alias("rating"), "pred")


def search_networks(rows: DataFrame, seed: int) -> list[networks.Fitted]:
    """Fit four designs, then a grid of learning rates and weight decays around the one with the least validation RMSE."""
    fits = networks.fit_networks(rows, DESIGNS, seed=seed)
    first = min(fits, key=lambda f: f.best[1]).net
    grid = [replace(first, run=f"{first.run}_lr{lr}_wd{decay}", lr=lr, weight_decay=decay)
            for lr in RATES for decay in DECAYS if (lr, decay) != (first.lr, first.weight_decay)]
    return fits + networks.fit_networks(rows, grid, seed=seed)


def tune_rating_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four designs on the validation rows, search a grid around the winner and test only the best run.

    The runs, their epochs and the chosen model with its settings are written as tables.
    """
    st = stages_for(spark, data_dir)
    fits = search_networks(st.network_rows, st.seed)
    chosen = min(fits, key=lambda f: f.best[1])
    scored = networks.score_network(st.network_rows.filter("split = 'test'"), chosen)
    test = metrics.regression_metrics(scored, y="label").first()
    root = new_run_dir(spark, "tune_rating_network")
    log_runs(spark, fits, root, (chosen.net.run, test["rmse"], test["mae"]))
    settings = {k: str(v) for k, v in asdict(chosen.net).items()}
    sinks.write_table(spark.createDataFrame([(settings, chosen.flat.tolist())], "settings map<string,string>, weights array<double>"),
                      f"{root}/model")
    rows = [(f.net.run, f.net.lr, f.net.weight_decay, f.best[0], f.best[1], f.best[2], f is chosen,
             *((test["rmse"], test["mae"]) if f is chosen else (None, None))) for f in fits]
    return spark.createDataFrame(rows, "run string, lr double, weight_decay double, best_epoch int, val_rmse double, "
                                       "val_mae double, chosen boolean, test_rmse double, test_mae double")


def unrated_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every product without a rating or reviews, the weakest first.

    A forest learns from the train rows of the rated products, from what is known before the first review. Missing
    numbers count as average. Its test error is written beside that of the mean rating.
    """
    st = stages_for(spark, data_dir)
    rated = "coalesce(rating, 0) > 0 and coalesce(n_reviews, 0) > 0"
    new = reviews.first_products(st.catalog).filter(f"not ({rated})").withColumn("rating", F.lit(None).cast("double"))
    rows = st.split_catalog.unionByName(new.withColumn("split", F.lit("new")), allowMissingColumns=True)
    coded = features.target_encode(features.one_hot(features.standardize(rows, FORECAST_COLUMNS)), seed=st.seed)
    numbers = F.array(*[F.coalesce(f"z_{c}", F.lit(0.0)) for c in FORECAST_COLUMNS], "brand_enc")
    coded = stored(coded.select("nmId", "category", "brand", "split", "rating", F.concat(numbers, "onehot").alias("features")),
                   "forecast_rows")
    scored = models.score(coded, models.fit_forest(coded, y="rating", seed=st.seed))
    mean = models.fit_mean_baseline(coded)
    root = new_run_dir(spark, "unrated_product_forecast")
    errors = [metrics.regression_metrics(d.filter("split = 'test'")).withColumn("model", F.lit(name))
              for name, d in (("forest", scored), ("mean", mean))]
    sinks.write_table(errors[0].union(errors[1]), f"{root}/test_errors")
    ranked = block_rank(scored.filter("split = 'new'").withColumn("_step", F.floor(F.col("pred") * 1000)), [], ["_step"],
                        ["pred", "nmId"], out="priority")
    out = ranked.select("nmId", "category", "brand", F.col("pred").alias("pred_rating"), F.col("priority").cast("int").alias("priority"))
    return spark.read.parquet(sinks.write_table(out, f"{root}/forecast"))
