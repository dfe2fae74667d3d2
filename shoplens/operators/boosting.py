"""Histogram boosting of regression stumps, fitted in one pass over the data.

Features are cut into bins. A stump adds one number to some bins of a feature and another to the rest, so all that boosting
ever needs to know of the rows is how many lie in each pair of bins and the sum of targets in each bin. One pass counts
these per fold; every round, and every fold of the cross-validation, then works on the counts alone. The model is a sum of
one function per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .sampling import DEFAULT_SEED

BINS = 64
FOLDS = 5
#: Targets are summed as whole multiples of this, so that sums do not depend on the rows' order.
UNIT = 2.0**-24


@dataclass
class BoostedStumps:
    """A mean plus, for each feature, steps (upper edge, value); the last edge is infinite."""

    mean: float
    steps: list[list[tuple[float, float]]]

    def part(self, feature: int, x: str = "features") -> Column:
        """What one feature adds to the prediction."""
        value = F.col(x)[feature]
        *inner, (_, last) = self.steps[feature]
        out = F.lit(last)
        for edge, number in reversed(inner):
            out = F.when(value <= edge, F.lit(number)).otherwise(out)
        return out

    def predict_column(self, x: str = "features") -> Column:
        total = F.lit(self.mean)
        for i, steps in enumerate(self.steps):
            if len(steps) > 1:
                total = total + self.part(i, x)
        return total

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table (feature, edge, value); the mean has feature -1."""
        rows = [(-1, None, self.mean)] + [(i, float(e), float(v)) for i, steps in enumerate(self.steps) for e, v in steps]
        spark.createDataFrame(rows, "feature int, edge double, value double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedStumps:
        rows = spark.read.parquet(path).orderBy("feature", "edge").collect()
        steps: list[list[tuple[float, float]]] = [[] for _ in range(rows[-1]["feature"] + 1)]
        for r in rows[1:]:
            steps[r["feature"]].append((r["edge"], r["value"]))
        return cls(rows[0]["value"], steps)


def bin_edges(train: DataFrame, x: str, bins: int) -> list[np.ndarray]:
    """Upper edges of each feature's bins but the last, at quantiles of the training rows."""
    width = len(train.select(x).first()[0])
    shares = [i / bins for i in range(1, bins)]
    found = train.agg(*[F.percentile_approx(F.col(x)[i], shares, 10_000) for i in range(width)],
                      *[F.max(F.col(x)[i]) for i in range(width)]).first()
    return [np.array(sorted({v for v in found[i] if v < found[width + i]})) for i in range(width)]


def count_bins(train: DataFrame, x: str, y: str, fold: Column, edges: list[np.ndarray], folds: int) -> np.ndarray:
    """For each fold, rows in every pair of bins, and in a last column the sum of targets in each bin in UNITs."""
    first = np.cumsum([0] + [len(e) + 1 for e in edges])
    size = int(first[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, size, size + 1), np.int64)
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            target = np.rint(batch.column(1).to_numpy() / UNIT).astype(np.int64)
            own = batch.column(2).to_numpy()
            codes = np.column_stack([f + np.searchsorted(e, v) for f, e, v in zip(first, edges, values.T)])
            for k in np.unique(own):
                rows = codes[own == k]
                marks = np.zeros((len(rows), size), np.float32)
                np.put_along_axis(marks, rows, 1, axis=1)
                total[k, :, :size] += np.rint(marks.T @ marks).astype(np.int64)
                np.add.at(total[k, :, size], rows.ravel(), np.repeat(target[own == k], rows.shape[1]))
        kept = [(k, i) for k in range(folds) for i in np.flatnonzero(total[k, np.arange(size), np.arange(size)])]
        yield pa.record_batch([pa.array([k * size + i for k, i in kept], pa.int32()),
                               pa.array([total[k, i] for k, i in kept], pa.list_(pa.int64()))], ["row", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = parts["counts"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).sum(0)
        return pa.table([parts["row"][:1], pa.array([total], pa.list_(pa.int64()))], ["row", "counts"])

    rows = train.select(x, F.col(y).cast("double"), fold.cast("int")).mapInArrow(count, "row int, counts array<bigint>")
    out = np.zeros((folds * size, size + 1))
    for r in rows.groupBy("row").applyInArrow(add, rows.schema).collect():
        out[r["row"]] = r["counts"]
    out[:, size] *= UNIT
    return out.reshape(folds, size, size + 1)


def boost(counts: np.ndarray, first: np.ndarray, rounds: int, rate: float, leaf_rows: int) -> tuple[float, np.ndarray]:
    """Mean target and what each bin adds to it, from the counts of `count_bins`."""
    pairs, sums = counts[:, :-1], counts[:, -1]
    rows = np.diag(pairs)
    n = rows[: first[1]].sum()
    mean = sums[: first[1]].sum() / max(n, 1)
    left_over = sums - mean * rows  # of the targets, by bin
    added = np.zeros(len(rows))
    for _ in range(rounds):
        best, split = 1e-12, None
        for low, high in zip(first, first[1:]):
            below, total = np.cumsum(rows[low:high])[:-1], np.cumsum(left_over[low:high])
            ok = (below >= leaf_rows) & (n - below >= leaf_rows)
            if ok.any():
                a, b = total[:-1][ok], total[-1] - total[:-1][ok]
                gain = a**2 / below[ok] + b**2 / (n - below[ok]) - total[-1] ** 2 / n
                i = gain.argmax()
                if gain[i] > best:
                    best, split = gain[i], (low, high, np.flatnonzero(ok)[i] + 1, a[i] / below[ok][i], b[i] / (n - below[ok][i]))
        if split is None:
            break
        low, high, at, a, b = split
        step = rate * np.where(np.arange(high - low) < at, a, b)
        added[low:high] += step
        left_over = left_over - pairs[:, low:high] @ step
    return mean, added


def fit_stumps(train: DataFrame, x: str = "features", y: str = "label", rounds: int = 100, rate: float = 0.1,
               leaf_rows: int = 20, bins: int = BINS, folds: int = FOLDS, seed: int = DEFAULT_SEED,
               key: str = "nmId") -> BoostedStumps:
    """Boost stumps on squared error, then draw predictions towards the mean as far as held-out folds advise.

    With little signal in few rows, boosting alone predicts new rows worse than the mean does. Each fold is predicted by a
    fit on the others; the factor between 0 and 1 that suits these predictions best scales what the features add.
    """
    edges = bin_edges(train, x, bins)
    first = np.cumsum([0] + [len(e) + 1 for e in edges])
    counts = count_bins(train, x, y, F.pmod(seeded_hash(seed, "boost", key), F.lit(folds)), edges, folds)
    whole = counts.sum(0)
    along = square = 0.0
    for fold in counts:
        mean, added = boost(whole - fold, first, rounds, rate, leaf_rows)
        along += added @ (fold[:, -1] - mean * np.diag(fold))
        square += added @ fold[:, :-1] @ added
    factor = min(max(along / square, 0.0), 1.0) if square else 0.0
    mean, added = boost(whole, first, rounds, rate, leaf_rows)
    added *= factor
    steps = []
    for low, high, own in zip(first, first[1:], edges):
        values, ends = added[low:high], [*own.tolist(), float("inf")]
        steps.append([(e, float(v)) for i, (e, v) in enumerate(zip(ends, values)) if i + 1 == len(ends) or values[i + 1] != v])
    return BoostedStumps(float(mean), steps)
