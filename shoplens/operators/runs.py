"""Analytics over logged training runs.

Runs are rows (run_id, experiment, run, start_time, status, metrics map,
params map); per-step records are rows (run_id, step, epoch, logged_at,
metrics map).  Everything here is a grouped aggregate or a window per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_METRICS = ("val_rmse", "val_mae", "best_val_rmse", "best_val_mae", "test_rmse", "test_mae",
               "val_macro_f1", "best_val_macro_f1", "test_macro_f1")

# Per experiment: (validation metric, lower is better, test metric, default patience).
EXPERIMENTS = {
    "rating-tabular": ("val_rmse", True, "test_rmse", 10),
    "review-mark": ("val_macro_f1", False, "test_macro_f1", 3),
}
SKIPPED_RUNS = ("dataset", "final_test")


def latest_runs(runs: DataFrame, metrics: tuple[str, ...] = RUN_METRICS) -> DataFrame:
    """Newest run per (experiment, run name), ties to the greatest run_id; metrics as columns."""
    named = runs.filter(F.col("run").isNotNull())
    last = named.groupBy("experiment", "run").agg(
        F.max_by(F.struct("run_id", "start_time", "metrics"), F.struct("start_time", "run_id")).alias("r"))
    return last.select("experiment", "run", "r.run_id", "r.start_time",
                       *[F.col("r.metrics").getItem(m).alias(m) for m in metrics])


def leaderboard(latest: DataFrame) -> DataFrame:
    """Validation ranking per experiment, preferring the best-epoch metric over the final one; values are rounded after ranking."""
    parts = []
    for exp, (metric, ascending, _, _) in EXPERIMENTS.items():
        rows = latest.filter((F.col("experiment") == exp) & ~F.col("run").isin(*SKIPPED_RUNS))
        value = F.coalesce(F.col(f"best_{metric}"), F.col(metric))
        rows = rows.select("experiment", "run", F.lit(metric).alias("metric"), value.alias("value"))
        order = F.col("value").asc_nulls_last() if ascending else F.col("value").desc_nulls_last()
        w = Window.partitionBy("experiment").orderBy(order, "run")
        parts.append(rows.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("value", F.round("value", 4)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_comparison(board: DataFrame, latest: DataFrame) -> DataFrame:
    """Best-ranked run of each model family (name up to its first underscore) per experiment."""
    fam = board.withColumn("family", F.split("run", "_").getItem(0))
    best = fam.groupBy("experiment", "family").agg(F.min_by(F.struct("run", "value"), "rank").alias("b"))
    best = best.select("experiment", "family", F.col("b.run").alias("run"), F.col("b.value").alias("val_value"))
    test = F.lit(None).cast("double")
    for exp, (_, _, test_metric, _) in EXPERIMENTS.items():
        test = F.when(F.col("experiment") == exp, F.col(test_metric)).otherwise(test)
    tests = latest.select("experiment", "run", F.round(test, 4).alias("test_value"))
    return best.join(tests, ["experiment", "run"], "left").select("experiment", "family", "run", "val_value",
                                                                    "test_value")


def epoch_history(log: DataFrame) -> DataFrame:
    """One merged metrics map per (run_id, epoch rounded half to even).

    For each metric key the record with the largest step wins, so
    identical repeated records change nothing.
    """
    e = log.filter(F.col("epoch").isNotNull()).select(
        "run_id", F.bround("epoch", 0).cast("int").alias("epoch"), "step", F.explode("metrics").alias("k", "v"))
    last = e.groupBy("run_id", "epoch", "k").agg(F.max_by("v", "step").alias("v"))
    return last.groupBy("run_id", "epoch").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v")))).alias("metrics"))


def best_epoch(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Best epoch and early-stopping epoch per run from its history and patience.

    An epoch improves when strictly better than every earlier one; the walk
    stops at the first epoch that ends ``patience`` non-improving epochs in a
    row (else at the last); best_epoch is the last improvement up to there.
    """
    metric = F.lit(None).cast("string")
    lower = F.lit(None).cast("boolean")
    patience = F.lit(None).cast("int")
    for exp, (m, asc, _, p) in EXPERIMENTS.items():
        hit = F.col("experiment") == exp
        metric = F.when(hit, F.lit(m)).otherwise(metric)
        lower = F.when(hit, F.lit(asc)).otherwise(lower)
        patience = F.when(hit, F.coalesce(F.col("params").getItem("patience").try_cast("int"), F.lit(p))).otherwise(patience)
    r = runs.select("run_id", metric.alias("metric"), lower.alias("lower"), patience.alias("patience")).filter(
        F.col("metric").isNotNull())
    h = history.join(r, "run_id").select("run_id", "epoch", "lower", "patience",
                                         F.col("metrics").getItem(F.col("metric")).alias("v")).filter(F.col("v").isNotNull())
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    score = F.when(F.col("lower"), F.col("v")).otherwise(-F.col("v"))
    h = h.withColumn("_s", score).withColumn("_prev", F.min("_s").over(before))
    h = h.withColumn("_imp", F.col("_prev").isNull() | (F.col("_s") < F.col("_prev")))
    h = h.withColumn("_idx", F.row_number().over(w))
    h = h.withColumn("_last_imp", F.max(F.when(F.col("_imp"), F.col("_idx"))).over(upto))
    h = h.withColumn("_ends", (F.col("_idx") - F.col("_last_imp")) >= F.col("patience"))
    g = h.groupBy("run_id").agg(
        F.min(F.when(F.col("_ends"), F.col("epoch"))).alias("_stop"), F.max("epoch").alias("_last"),
        F.collect_list(F.struct("epoch", "_imp", "v")).alias("_rows"))
    stop = F.coalesce("_stop", "_last")
    imps = F.filter("_rows", lambda x: x["_imp"] & (x["epoch"] <= stop))
    best = F.array_max(F.transform(imps, lambda x: F.struct(x["epoch"].alias("e"), x["v"].alias("v"))))
    return g.select("run_id", best["e"].cast("int").alias("best_epoch"), best["v"].alias("best_value"),
                    stop.cast("int").alias("stopped_epoch"))


# Reference SQL (DuckDB) for the run-log queries, over views run_log and epoch_log.
LATEST_RUNS_SQL = """
SELECT experiment, run, run_id, start_time,
       metrics['val_rmse'] AS val_rmse, metrics['val_mae'] AS val_mae,
       metrics['best_val_rmse'] AS best_val_rmse, metrics['best_val_mae'] AS best_val_mae,
       metrics['test_rmse'] AS test_rmse, metrics['test_mae'] AS test_mae,
       metrics['val_macro_f1'] AS val_macro_f1, metrics['best_val_macro_f1'] AS best_val_macro_f1,
       metrics['test_macro_f1'] AS test_macro_f1
FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment, run ORDER BY start_time DESC, run_id DESC) AS rn
  FROM run_log WHERE run IS NOT NULL
) WHERE rn = 1
"""

EPOCH_HISTORY_SQL = """
WITH rec AS (
  SELECT run_id, CAST(round_even(epoch, 0) AS INTEGER) AS epoch, step, unnest(map_keys(metrics)) AS k,
         unnest(map_values(metrics)) AS v
  FROM epoch_log WHERE epoch IS NOT NULL
), last AS (
  SELECT run_id, epoch, k, arg_max(v, step) AS v FROM rec GROUP BY run_id, epoch, k
)
SELECT run_id, epoch, map_from_entries(list({'k': k, 'v': v} ORDER BY k)) AS metrics
FROM last GROUP BY run_id, epoch
"""
