"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import BASE, mix, pieces

SIZES = (2, 3)
BUCKETS = 8192
UNKNOWN = "und"
#: Lower case of the characters below 0x590 (Latin, Greek, Cyrillic, Armenian) that stay one character.
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x590)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket in each language, and each language's prior."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case and the texts' offsets among them."""
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    small = chars < len(LOWER)
    chars = np.where(small, LOWER[np.where(small, chars, 0)], chars)
    return chars, np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]


def _grams(chars: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size the buckets of all n-grams, and the texts' offsets among them."""
    for size in SIZES:
        if len(chars) < size:
            continue
        h = np.full(len(chars) - size + 1, size, np.uint64)
        for k in range(size):
            h = h * np.uint64(BASE) + chars[k : k + len(h)]
        own = np.ones(len(h), bool)
        for k in range(1, size):
            cut = offsets[1:-1] - k
            own[cut[(cut >= 0) & (cut < len(h))]] = False
        before = np.concatenate([[0], np.cumsum(own)])
        yield (mix(h[own]) % np.uint64(BUCKETS)).astype(np.int32), before[np.minimum(offsets, len(h))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for row, data, offsets in pieces(batch.column(1)):
            own = langs[row : row + len(offsets) - 1]
            chars, at = _characters(data, offsets)
            grams = list(_grams(chars, at))
            for lang in set(own):
                mine = own == lang
                docs[lang] = docs.get(lang, 0) + int(mine.sum())
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets, cut in grams:
                    total += np.bincount(buckets[np.repeat(mine, np.diff(cut))], minlength=BUCKETS)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * (len(at) + 1)), np.append(at, -1), np.append(total[at], docs[lang])],
                              ["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on every row with a language.

    Tasks count n-grams by bucket, so what reaches the driver is at most 8193 numbers for each distinct label;
    labels are taken to be language codes, of which there are at most a few thousand.
    """
    rows = (labelled.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
            .mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket").alias("at"), F.collect_list("n").alias("n")).orderBy("lang").collect())
    table, prior = np.ones((len(rows), BUCKETS + 1)), np.ones(len(rows))
    for i, r in enumerate(rows):
        table[i, r["at"]] += r["n"]
        prior[i] = table[i, -1]
    table = table[:, :-1]
    return LanguageModel([r["lang"] for r in rows], np.log(prior / max(prior.sum(), 1)),
                         np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`; both come from the text alone.

    A null text, a text without letters and any text under a model without languages get `und` and score 0.
    Rows and other columns pass through; those that have the added names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            names, scores = [], []
            for _, data, offsets in pieces(pa.array(texts, pa.string(), from_pandas=True)):
                chars, at = _characters(data, offsets)
                letters = [c for c in np.unique(chars) if chr(c).isalpha()]
                has = np.diff(np.concatenate([[0], np.cumsum(np.isin(chars, letters))])[at]) > 0
                sums = np.repeat(m.prior[None, :], len(at) - 1, 0)
                for buckets, cut in _grams(chars, at):
                    full = np.flatnonzero(np.diff(cut))
                    for i in range(len(m.languages) if len(full) else 0):
                        sums[full, i] += np.add.reduceat(m.table[i][buckets], cut[full], dtype=np.float64)
                if not m.languages:
                    names += [UNKNOWN] * len(has)
                    scores += [0.0] * len(has)
                    continue
                best = sums.argmax(axis=1)
                share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                names += [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, has)]
                scores += np.where(has, share, 0.0).tolist()
            yield pd.DataFrame({"lang_pred": names, "score": np.array(scores, float)})

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return (docs.withColumn("__guess", guess(F.col(text_col).cast("string")))
            .withColumns({"lang_pred": F.col("__guess.lang_pred"), "score": F.col("__guess.score")}).drop("__guess"))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold that is never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == 0
