"""Feed-forward networks that predict ratings, trained data-parallel.

All networks of a comparison train together. In each epoch every task starts from the shared weights, takes Adam steps
on its own rows, batch by batch, and the new weights are averaged by the rows behind them. The same pass scores the
validation rows with the weights that it starts from, so an epoch costs one job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 64
ROWS_PER_TASK = 20_000
BRAND_SIZE = 16


@dataclass(frozen=True)
class Network:
    """Design and training settings of one run."""

    run: str
    hidden: tuple[int, ...] = (64,)
    activation: str = "relu"
    dropout: float = 0.0
    batch_norm: bool = False
    brand_vectors: bool = False
    lr: float = 0.001
    weight_decay: float = 0.0


def _activate(z: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Values and slopes; GELU by its tanh form."""
    if kind == "relu":
        return np.maximum(z, 0), (z > 0).astype(float)
    if kind == "selu":
        below = 1.7580993408473766 * np.exp(np.minimum(z, 0))
        return np.where(z > 0, 1.0507009873554805 * z, below - 1.7580993408473766), np.where(z > 0, 1.0507009873554805, below)
    if kind != "gelu":
        raise ValueError(f"unknown activation {kind}")
    t = np.tanh(0.7978845608 * (z + 0.044715 * z**3))
    return 0.5 * z * (1 + t), 0.5 * (1 + t) + 0.5 * z * (1 - t**2) * 0.7978845608 * (1 + 0.134145 * z**2)


class Weights:
    """One network's tensors as views of a flat vector."""

    def __init__(self, net: Network, n_inputs: int, n_brands: int, flat: np.ndarray | None = None):
        self.net = net
        shapes: dict[str, tuple[int, ...]] = {"brands": (n_brands + 1, BRAND_SIZE)} if net.brand_vectors else {}
        size = n_inputs + BRAND_SIZE * net.brand_vectors
        for i, h in enumerate((*net.hidden, 1)):
            shapes |= {f"w{i}": (size, h), f"b{i}": (h,)}
            if net.batch_norm and i < len(net.hidden):
                shapes |= {f"scale{i}": (h,), f"mean{i}": (h,), f"var{i}": (h,)}
            size = h
        self.flat = np.zeros(sum(int(np.prod(s)) for s in shapes.values())) if flat is None else flat
        self.of, at = {}, 0
        for name, shape in shapes.items():
            n = int(np.prod(shape))
            self.of[name] = self.flat[at : at + n].reshape(shape)
            at += n

    def start(self, mean: float, seed: int) -> np.ndarray:
        """Random weights whose first predictions are the mean rating."""
        rng = np.random.default_rng(seed)
        last = len(self.net.hidden)
        for name, t in self.of.items():
            if name.startswith("w"):
                t[:] = 0 if name == f"w{last}" else rng.normal(0, np.sqrt(2 / t.shape[0]), t.shape)
            elif name.startswith(("scale", "var")):
                t[:] = 1
            elif name == "brands":
                t[1:] = rng.normal(0, 0.1, t[1:].shape)
        self.of[f"b{last}"][:] = mean
        return self.flat

    def predict(self, x: np.ndarray, brand: np.ndarray, steps: list | None = None, rng=None) -> np.ndarray:
        """Predictions; with `steps`, a training pass that notes there what the slopes need."""
        p, net = self.of, self.net
        a = np.hstack([x, p["brands"][brand]]) if net.brand_vectors else x
        for i in range(len(net.hidden)):
            z, entry, unit = a @ p[f"w{i}"] + p[f"b{i}"], a, None
            if net.batch_norm:
                mean, var = (z.mean(0), z.var(0)) if steps is not None else (p[f"mean{i}"], p[f"var{i}"])
                if steps is not None:
                    p[f"mean{i}"][:] = 0.9 * p[f"mean{i}"] + 0.1 * mean
                    p[f"var{i}"][:] = 0.9 * p[f"var{i}"] + 0.1 * var
                unit = (z - mean) / np.sqrt(var + 1e-5)
                entry, z = (a, np.sqrt(var + 1e-5)), unit * p[f"scale{i}"]
            a, slope = _activate(z, net.activation)
            if steps is not None:
                keep = (rng.random(a.shape) >= net.dropout) / (1 - net.dropout)
                a = a * keep
                steps.append((entry, unit, slope * keep))
        if steps is not None:
            steps.append(a)
        last = len(net.hidden)
        return (a @ p[f"w{last}"] + p[f"b{last}"])[:, 0]

    def slopes(self, x: np.ndarray, brand: np.ndarray, y: np.ndarray, like: "Weights", rng) -> np.ndarray:
        """Gradient of the mean squared error, written into `like`."""
        steps: list = []
        d = (2 * (self.predict(x, brand, steps, rng) - y) / len(y))[:, None]
        g, last = like.of, len(self.net.hidden)
        like.flat[:] = 0
        g[f"w{last}"][:], g[f"b{last}"][:] = steps[-1].T @ d, d.sum(0)
        d = d @ self.of[f"w{last}"].T
        for i in reversed(range(last)):
            entry, unit, slope = steps[i]
            d = d * slope
            if self.net.batch_norm:
                entry, spread = entry
                g[f"scale{i}"][:] = (d * unit).sum(0)
                d = d * self.of[f"scale{i}"]
                d = (d - d.mean(0) - unit * (d * unit).mean(0)) / spread
            g[f"w{i}"][:], g[f"b{i}"][:] = entry.T @ d, d.sum(0)
            d = d @ self.of[f"w{i}"].T
        if self.net.brand_vectors:
            np.add.at(g["brands"], brand, d[:, x.shape[1] :])
            g["brands"][0] = 0
        return like.flat


def _inputs(pdf: pd.DataFrame, net: Network) -> np.ndarray:
    """Feature rows, far outliers drawn in by a logarithm."""
    x = np.stack(pdf["features_no_brand" if net.brand_vectors else "features"].to_numpy())
    return np.sign(x) * np.log1p(np.abs(x))


def _adam(w: Weights, state: np.ndarray, x, brand, y, g: Weights, rng) -> None:
    """One step; `state` holds the weights, both moments and the number of steps."""
    n, net = len(w.flat), w.net
    m, v = state[n : 2 * n], state[2 * n : 3 * n]
    slope = w.slopes(x, brand, y, g, rng) + net.weight_decay * w.flat
    state[-1] += 1
    m[:] = 0.9 * m + 0.1 * slope
    v[:] = 0.999 * v + 0.001 * slope**2
    step = net.lr * (m / (1 - 0.9 ** state[-1])) / (np.sqrt(v / (1 - 0.999 ** state[-1])) + 1e-8)
    for name, part in Weights(net, x.shape[1], w.of["brands"].shape[0] - 1 if net.brand_vectors else 0, step).of.items():
        if not name.startswith(("mean", "var")):
            w.of[name] -= part


@dataclass
class Fitted:
    """The best epoch's weights of one run and the validation errors of all its epochs."""

    net: Network
    flat: np.ndarray
    sizes: tuple[int, int]
    epochs: list[tuple[int, float, float]]
    best: tuple[int, float, float]


def fit_networks(df: DataFrame, nets: list[Network], max_epochs: int = 50, patience: int = 10, seed: int = 42) -> list[Fitted]:
    """Train all networks on the train rows; each keeps the weights of its epoch with the least validation RMSE.

    df: split, label, features, features_no_brand, brand_idx. A network stops after `patience` epochs without a better one.
    """
    spark = df.sparkSession
    rows = df.filter("split in ('train', 'val')")
    known = rows.agg(F.count_if(F.col("split") == "train"), F.avg(F.when(F.col("split") == "train", F.col("label"))),
                     F.max("brand_idx"), F.max(F.size("features"))).first()
    sizes = {net: (known[3] - net.brand_vectors, known[2]) for net in nets}
    rows = rows.repartition(1 + known[0] // ROWS_PER_TASK, F.xxhash64("nmId")).persist()
    states = {}
    for net in nets:
        flat = Weights(net, *sizes[net]).start(known[1], seed)
        states[net] = np.concatenate([flat, np.zeros(2 * len(flat) + 1)])
    fitted = {net: Fitted(net, states[net], sizes[net], [], (0, np.inf, np.inf)) for net in nets}
    active = list(nets)
    for epoch in range(max_epochs + 1):
        shared = spark.sparkContext.broadcast((epoch, {net: states[net] for net in active}))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            at, start = shared.value
            local = {net: s.copy() for net, s in start.items()}
            rng, n, errors = np.random.default_rng([seed, at]), 0, np.zeros((len(start), 3))
            for pdf in batches:
                val, train = pdf[pdf["split"] == "val"], pdf[pdf["split"] == "train"]
                order = rng.permutation(len(train))
                n += len(train)
                for i, (net, state) in enumerate(local.items()):
                    length = (len(state) - 1) // 3
                    if len(val):
                        e = Weights(net, *sizes[net], start[net][:length]).predict(
                            _inputs(val, net), val["brand_idx"].to_numpy()) - val["label"].to_numpy()
                        errors[i] += len(val), e @ e, np.abs(e).sum()
                    if not len(train):
                        continue
                    w, g = Weights(net, *sizes[net], state[:length]), Weights(net, *sizes[net])
                    x, brand, y = _inputs(train, net), train["brand_idx"].to_numpy(), train["label"].to_numpy()
                    for part in np.array_split(order, max(1, len(order) // BATCH)):
                        _adam(w, state, x[part], brand[part], y[part], g, rng)
            table = np.concatenate([[n], errors.ravel(), *(s * n for s in local.values())])
            yield pd.DataFrame({"place": np.arange(len(table)), "total": table})

        total = (rows.mapInPandas(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
                 .toPandas().sort_values("place")["total"].to_numpy())
        shared.unpersist()
        at = 1 + 3 * len(active)
        errors = total[1:at].reshape(-1, 3)
        for net, (n, squares, absolute) in zip(list(active), errors):
            now, fit = (epoch, float(np.sqrt(squares / max(n, 1))), float(absolute / max(n, 1))), fitted[net]
            if epoch:
                fit.epochs.append(now)
            if epoch and now[1] < fit.best[1]:
                fit.best, fit.flat = now, states[net][: (len(states[net]) - 1) // 3].copy()
            states[net] = total[at : at + len(states[net])] / max(total[0], 1)
            at += len(states[net])
            if epoch - fit.best[0] >= patience:
                active.remove(net)
        if not active:
            break
    rows.unpersist()
    return list(fitted.values())


def score_network(df: DataFrame, fit: Fitted, out: str = "pred") -> DataFrame:
    """Add the network's prediction to every row."""
    shared = df.sparkSession.sparkContext.broadcast((fit.net, fit.sizes, fit.flat))

    @F.pandas_udf("double")
    def predict(features: pd.Series, features_no_brand: pd.Series, brand_idx: pd.Series) -> pd.Series:
        net, sizes, flat = shared.value
        pdf = pd.DataFrame({"features": features, "features_no_brand": features_no_brand})
        return pd.Series(Weights(net, *sizes, flat).predict(_inputs(pdf, net), brand_idx.to_numpy()))

    return df.withColumn(out, predict("features", "features_no_brand", "brand_idx"))
