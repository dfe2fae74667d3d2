"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

Numbers are first cut to a grid, so that all sums over the corpus are whole numbers and come out the same however the rows
are spread. The covariance is gathered over distinct vectors, centred before multiplying; its components are found on the
driver, where only a matrix of the dimensions' size arrives, and broadcast for the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .symmetric_eigen import EPS, leading_eigenpairs

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
#: Rows that are multiplied at once.
BLOCK = 4096
#: Grid values beyond this would not be exact as double.
LARGEST = 2**52


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of grid vectors."""

    n: int  # distinct vectors
    sums: list[int]  # of the distinct vectors, by dimension
    values: np.ndarray  # variances of the components, largest first
    components: np.ndarray  # unit vectors as rows
    explained: np.ndarray  # shares of the total variance
    identity_error: float  # largest distance of the whitened vectors' covariance from the identity


def grid_vectors(vectors: DataFrame, vector_col: str = "embedding", scale: int = SCALE, shift: int = SHIFT) -> Column:
    """A row's vector as whole numbers, floor(scale * c) + shift; null where an entry is missing, not finite or too large."""
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.when(
        F.abs(c * scale) < LARGEST, F.floor(c * scale) + shift))
    return F.when(~F.exists(whole, lambda x: x.isNull()) & (F.size(whole) > 0), whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            yield _matrix(batch.column(0).slice(at, BLOCK))


def _added(partials: DataFrame) -> np.ndarray:
    """Sum of whole-number matrices, each given as rows (row, high array<long>, low array<long>), as Python integers."""

    def add(rows: pa.Table) -> pa.Table:
        total = [pa.array([_matrix(rows[part].combine_chunks()).sum(0)], pa.list_(pa.int64())) for part in ("high", "low")]
        return pa.table([rows["row"][:1], *total], ["row", "high", "low"])

    found = partials.groupBy("row").applyInArrow(add, partials.schema).collect()
    return np.array([[h * 2**32 + low for h, low in zip(r["high"], r["low"])] for r in sorted(found)], object)


def _partial(matrix: np.ndarray) -> pa.RecordBatch:
    """A task's share of a sum, in halves that stay within a long when many tasks are added."""
    halves = [pa.array(list(part), pa.list_(pa.int64())) for part in (matrix >> 32, matrix & 0xFFFFFFFF)]
    return pa.record_batch([pa.array(range(len(matrix)), pa.int32()), *halves], ["row", "high", "low"])


PARTIAL = "row int, high array<bigint>, low array<bigint>"


def _whole_products(y: np.ndarray) -> np.ndarray:
    """y'y for whole numbers, exact: in floating point where that is exact, which is fast, or else as integers."""
    peak = int(np.abs(y).max(initial=0))
    if peak**2 * len(y) < 2**53:
        f = y.astype(float)
        return (f.T @ f).astype(np.int64)
    if peak**2 * len(y) < 2**62:
        return y.T @ y
    raise OverflowError(f"grid values spread over {peak}; choose a smaller scale")


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance, divisor n, of whole-number vectors in the first column, correct to the last digit.

    Vectors are centred on the mean's nearest whole number; what is left of the mean is taken out in exact integers.
    """
    centre = np.array([round(s / n) for s in sums], np.int64)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), np.int64)
        for block in _blocks(batches):
            product = _whole_products(block - centre)
            if np.abs(total).max(initial=0) > 2**62 - np.abs(product).max(initial=0):
                yield _partial(total)
                total = np.zeros_like(total)
            total += product
        yield _partial(total)

    products = _added(vectors.mapInArrow(multiply, PARTIAL))
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], object)
    return ((products * n - np.outer(rest, rest)) / n**2).astype(float)


def _centred(block: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    whole = np.array([s // n for s in sums], np.int64)
    return (block - whole) - np.array([s % n / n for s in sums])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    k = len(model.values)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k + 1))
        for block in _blocks(batches):
            white = whiten(_centred(block, model.n, model.sums), shared.value)
            total += white.T @ np.column_stack([white, np.ones(len(white))])
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    entries = (vectors.mapInArrow(multiply, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
               .groupBy("at").agg(F.sum("value").alias("value")).collect())
    total = np.array([r["value"] for r in sorted(entries)]).reshape(k, k + 1) / model.n
    return float(np.abs(total[:, :k] - np.outer(total[:, k], total[:, k]) - np.eye(k)).max())


def whiten(centred: np.ndarray, model: Whitening) -> np.ndarray:
    return (centred @ model.components.T) / np.sqrt(model.values)


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors of the whole-number column `x`; None if there are none.

    Components without variance are left out, so there may be fewer than asked for.
    """
    distinct = written(grid.select("x").distinct(), "whitening-fit")
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, sums = sums[0]["n"], [int(r["sum"]) for r in sums]
    matrix = covariance(distinct, n, sums)
    values, vectors = leading_eigenpairs(matrix, components)
    # What rounding alone can leave of a variance of zero.
    real = values > 16 * len(sums) * EPS * max(values[0], 0.0)
    model = Whitening(n, sums, values[real], vectors[real], values[real] / (np.trace(matrix) or 1.0), 0.0)
    error = identity_error(distinct, model) if real.any() else 0.0
    return Whitening(n, sums, model.values, model.components, model.explained, error)


def _deviations(block: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of (n * x - sum)**2, exact; null where it does not fit a long."""
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)
    y = block - centre
    peak = (int(np.abs(y).max(initial=0)) + 1) * n
    if peak**2 * len(sums) < 2**63:
        return ((y * n - rest.astype(np.int64)) ** 2).sum(1).tolist()
    exact = ((y.astype(object) * n - rest) ** 2).sum(1)
    return [int(e) if e < 2**63 else None for e in exact]


def whiten_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: the id, `component` from 1, `n` distinct vectors, the vector's
    `deviation` from their mean (times n, squared and summed), its `whitened` value, the share of variance `explained`
    and the fit's `identity_error`.

    Vectors that are null or empty, or hold a null, infinite or NaN entry or one too large for the grid, give no rows. If
    lengths differ, vectors of the most frequent length count, the longer on ties. Repeated rows and null ids are
    whitened like others, and weigh once in the fit. Without any variance there are no components and so no rows. No
    other column is read.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    grid = vectors.select(grid_vectors(vectors, vector_col).alias("x"), F.col(id_col).alias("id")).filter("x is not null")
    lengths = grid.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    model = None
    if lengths:
        grid = grid.filter(F.size("x") == lengths["length"])
        model = fit_whitening(grid, components)
    if model is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        k = len(fit.values)
        for batch in batches:
            for at in range(0, len(batch) if k else 0, BLOCK):
                part = batch.slice(at, BLOCK)
                block = _matrix(part.column(0))
                row, component = np.divmod(np.arange(len(block) * k), k)
                deviation = pa.array(_deviations(block, fit.n, fit.sums), pa.int64())
                yield pa.record_batch(
                    [part.column(1).take(pa.array(row)), pa.array(component + 1, pa.int32()), np.full(len(row), fit.n),
                     deviation.take(pa.array(row)), whiten(_centred(block, fit.n, fit.sums), fit).ravel(),
                     fit.explained[component], np.full(len(row), fit.identity_error)],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(project, schema).withColumnRenamed("id", id_col)
