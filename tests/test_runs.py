import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shoplens.operators import runs


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("run_log", "epoch_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_runs_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = runs.latest_runs(spark.read.parquet(os.path.join(d, "run_log.parquet")))
    got = sorted((r.experiment, r.run, r.run_id, r.val_rmse, r.test_macro_f1) for r in got.collect())
    exp = sorted((r[0], r[1], r[2], r[4], r[12]) for r in _duck(d, runs.LATEST_RUNS_SQL))
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_epoch_history_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = runs.epoch_history(spark.read.parquet(os.path.join(d, "epoch_log.parquet")))
    got = sorted((r.run_id, r.epoch, tuple(sorted(r.metrics.items()))) for r in got.collect())
    exp = sorted((r[0], r[1], tuple(sorted(r[2].items()))) for r in _duck(d, runs.EPOCH_HISTORY_SQL))
    assert got == exp


def test_best_epoch_example(spark):
    # History and run rows invented for the test: RMSE 0.5, 0.4, 0.4, 0.45, 0.1 with patience 2.
    hist = spark.createDataFrame([("r", e, {"val_rmse": v}) for e, v in enumerate([0.5, 0.4, 0.4, 0.45, 0.1], 1)],
                                 "run_id string, epoch int, metrics map<string,double>")
    run = spark.createDataFrame([("r", "rating-tabular", {"patience": "2"})],
                                "run_id string, experiment string, params map<string,string>")
    row = runs.best_epoch(hist, run).first()
    assert (row.best_epoch, row.best_value, row.stopped_epoch) == (2, 0.4, 4)
