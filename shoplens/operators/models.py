"""Rating regressors fitted on the train split and applied to every product.

Fits are executor-side aggregations or MLlib estimators; only model-sized
state (coefficients, trees) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedStumps, fit_stumps
from .sampling import DEFAULT_SEED


def _train(df: DataFrame, split: str = "split") -> DataFrame:
    return df.filter(F.col(split) == "train")


def fit_mean_baseline(df: DataFrame, y: str = "rating", split: str = "split") -> DataFrame:
    """Predict the mean train rating for every row."""
    m = _train(df, split).agg(F.avg(y)).first()[0]
    return df.select("nmId", split, y, F.lit(m).cast("double").alias("pred"))


@dataclass
class RidgeModel:
    """Linear model b + w.x."""

    coef: np.ndarray
    intercept: float

    def predict(self, x: str = "features"):
        """Prediction as a native column expression."""
        terms = [F.col(x)[i] * F.lit(float(w)) for i, w in enumerate(self.coef)]
        expr = F.lit(float(self.intercept))
        for t in terms:
            expr = expr + t
        return expr

    def coefficients(self, spark) -> DataFrame:
        rows = [(-1, float(self.intercept))] + [(i, float(w)) for i, w in enumerate(self.coef)]
        return spark.createDataFrame(rows, "index int, coef double")


def gram_sums(df: DataFrame, x: str, y: str, d: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, float]:
    """n, sum of x, X'X, X'y and sum of y in one aggregation (d^2 sums, model-sized)."""
    aggs = [F.count(F.lit(1)), F.sum(y)]
    aggs += [F.sum(F.col(x)[i]) for i in range(d)]
    aggs += [F.sum(F.col(x)[i] * F.col(y)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs += [F.sum(F.col(x)[i] * F.col(x)[j]) for i, j in pairs]
    r = df.agg(*aggs).first()
    n, sy = int(r[0]), float(r[1] or 0.0)
    sx = np.array([r[2 + i] or 0.0 for i in range(d)], dtype=float)
    sxy = np.array([r[2 + d + i] or 0.0 for i in range(d)], dtype=float)
    xtx = np.zeros((d, d))
    for k, (i, j) in enumerate(pairs):
        xtx[i, j] = xtx[j, i] = r[2 + 2 * d + k] or 0.0
    return n, sx, xtx, sxy, sy


def fit_ridge(df: DataFrame, x: str = "features", y: str = "label", alpha: float = 1.0,
              split: str = "split") -> RidgeModel:
    """Minimise sum (y - b - w.x)^2 + alpha |w|^2 with b unpenalised.

    The Gram matrix is summed on the executors; the d x d solve on centred
    moments happens on the driver.
    """
    train = _train(df, split)
    d = len(train.select(x).first()[0])
    n, sx, xtx, sxy, sy = gram_sums(train, x, y, d)
    mx, my = sx / n, sy / n
    cxx = xtx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    w = np.linalg.solve(cxx + alpha * np.eye(d), cxy)
    return RidgeModel(w, float(my - mx @ w))


def fit_gbt(df: DataFrame, x: str = "features", y: str = "label", split: str = "split", seed: int = DEFAULT_SEED,
            rounds: int = 100) -> BoostedStumps:
    """Boosted regression stumps on squared error: rate 0.1, 20 rows per leaf.

    Ratings hold little signal, so deeper trees fit noise and do worse than the mean on new products.
    """
    return fit_stumps(_train(df, split), x, y, rounds, seed=seed)


def fit_forest(df: DataFrame, x: str = "features", y: str = "label", split: str = "split", seed: int = DEFAULT_SEED,
               trees: int = 300, max_depth: int = 6):
    """Random forest: bootstrap samples, every feature considered at each split, 20 rows per leaf."""
    train = _train(df, split).select(array_to_vector(x).alias("fv"), F.col(y).alias("y"))
    est = RandomForestRegressor(featuresCol="fv", labelCol="y", numTrees=trees, featureSubsetStrategy="all",
                                bootstrap=True, maxDepth=max_depth, minInstancesPerNode=20, seed=seed, subsamplingRate=1.0)
    return est.fit(train)


def score(df: DataFrame, model, x: str = "features", out: str = "pred") -> DataFrame:
    """Apply a fitted regressor (ridge coefficients, boosted stumps or an MLlib tree model) to every row."""
    if isinstance(model, RidgeModel):
        return df.withColumn(out, model.predict(x))
    if hasattr(model, "predict_column"):
        return df.withColumn(out, model.predict_column(x))
    scored = model.setFeaturesCol("fv").setPredictionCol("_pred").transform(df.withColumn("fv", array_to_vector(x)))
    return scored.withColumnRenamed("_pred", out).drop("fv")
