"""Batch scoring of id sequences with a supplied classifier."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import bounded_rows

#: Sequences scored at once.
BATCH = 512


class SequenceClassifier(Protocol):
    """Anything that turns a matrix of ids, one sequence a row, into one number per class."""

    def logits(self, ids: np.ndarray) -> np.ndarray: ...


class ConvolutionClassifier:
    """Word vectors, filters of several widths over them, each filter's maximum, and a linear layer.

    A filter's answer to a token at each of its places is computed once for the whole vocabulary; scoring a text then only
    looks answers up and adds them.
    """

    def __init__(self, tensors: dict[str, np.ndarray]):
        vectors = tensors["emb.weight"]
        layers = sorted({name.split(".")[1] for name in tensors if name.startswith("convs.")}, key=int)
        # [place in the window][token, filter]
        self.answers = [[vectors @ place.T for place in np.moveaxis(tensors[f"convs.{i}.weight"], 2, 0)] for i in layers]
        self.biases = [tensors[f"convs.{i}.bias"] for i in layers]
        self.weight, self.bias = tensors["fc.weight"], tensors["fc.bias"]

    def logits(self, ids: np.ndarray) -> np.ndarray:
        rows, length = ids.shape
        found = []
        for answers, bias in zip(self.answers, self.biases):
            width = len(answers)
            pad = width // 2  # zero vectors at both ends
            total = np.zeros((rows, length + 2 * pad - width + 1, len(bias)))
            for place, answer in enumerate(answers):
                first = max(0, pad - place)
                last = min(total.shape[1], length + pad - place)
                total[:, first:last] += answer[ids[:, first + place - pad : last + place - pad]]
            found.append(np.maximum(total.max(axis=1) + bias, 0))
        return np.hstack(found) @ self.weight.T + self.bias


def read_tensors(table: DataFrame) -> dict[str, np.ndarray]:
    """Tensors of a table (tensor, shape, weights), whose values are in order with the last index fastest."""
    return {r["tensor"]: np.array(r["weights"], float).reshape(r["shape"]) for r in bounded_rows(table, 1000, "the model table")}


def score_sequences(encoded: DataFrame, model: SequenceClassifier, classes: Sequence[int] = (1, 2, 3, 4, 5), ids: str = "ids",
                    out: str = "text_mark") -> DataFrame:
    """Add the class of the largest number, the first on ties; all sequences have one length."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def score(sequences: pa.Array) -> pa.Array:
        if not len(sequences):
            return pa.array([], pa.int32())
        matrix = sequences.flatten().to_numpy().reshape(len(sequences), -1)
        best = [shared.value.logits(matrix[at : at + BATCH]).argmax(axis=1) for at in range(0, len(matrix), BATCH)]
        return pa.array(np.array(classes, np.int32)[np.concatenate(best)])

    return encoded.withColumn(out, F.arrow_udf(score, "int")(F.col(ids)))


def hidden_complaints(scored: DataFrame) -> DataFrame:
    """Per product, how the marks that buyers gave compare with those that their words suggest."""
    hidden = (F.col("mark") >= 4) & (F.col("text_mark") <= 2)
    return scored.groupBy("nmId").agg(
        F.count("*").alias("n_reviews"), F.avg("mark").alias("mean_mark"), F.avg("text_mark").alias("mean_text_mark"),
        F.count_if(hidden).alias("n_hidden"))
