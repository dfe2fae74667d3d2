"""Find benchmark items in training texts, also after edits.

Every n-gram of an item's words is a seed, since any of them may be all that edits left intact. Tasks look the seeds up
in each text. Where some occur and the passage around them has enough of the item's words, Smith-Waterman alignment
scores it against the item, so that a copy with changed, added or missing words still counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import FOLDED, pieces, prefix_hashes, shingles, span_hashes, words

SEED_WORDS = 3
#: Least alignment score, as a share of the score of an exact copy.
MIN_SCORE = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark items go to the tasks in blocks of so many UTF-8 bytes at most.
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22


def _hashed(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of texts: first row, word hashes, each text's first word, hashes of n-grams within texts or 0."""
    for row, data, offsets in pieces(texts):
        starts, ends, first = words(data, offsets)
        hashes = span_hashes(prefix_hashes(data, FOLDED), starts, ends)
        grams = shingles(hashes, SEED_WORDS)
        for k in range(1, SEED_WORDS):
            cut = first[1:-1] - k
            grams[cut[(cut >= 0) & (cut < len(grams))]] = 0
        yield row, hashes, first, grams


class Seeds:
    """Sorted n-gram hashes with a bitmap that rules most other hashes out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes[hashes != 0])
        self.near = np.zeros(1 << FILTER_BITS, bool)
        self.near[self.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the n-grams that are seeds, and which seeds they are."""
        at = np.flatnonzero(self.near[grams & np.uint64((1 << FILTER_BITS) - 1)])
        seed = np.minimum(np.searchsorted(self.hashes, grams[at]), max(len(self.hashes) - 1, 0))
        hit = self.hashes[seed] == grams[at] if len(self.hashes) else np.zeros(len(at), bool)
        return at[hit], seed[hit]


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences, as a share of that of two equal items."""
    row, best = np.zeros(len(passage) + 1, np.int32), 0
    slope = -GAP * np.arange(len(passage) + 1, dtype=np.int32)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, int(row.max()))
    return best / (MATCH * len(item)) if len(item) else 0.0


def _items(block: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Word hashes and n-gram hashes of each item; an item too short for an n-gram has none."""
    all_words, grams = [], []
    for _, hashes, first, own in _hashed(pa.array(block["text"], pa.string(), from_pandas=True)):
        for a, b in zip(first[:-1], first[1:]):
            all_words.append(hashes[a:b])
            grams.append(own[a : max(a, b - SEED_WORDS + 1)])
    return all_words, grams


def _owners(seeds: Seeds, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The items that have each seed: seed i is in items[starts[i] : starts[i + 1]]."""
    own = [np.unique(g[g != 0]) for g in grams]
    seed = np.searchsorted(seeds.hashes, np.concatenate(own))
    item = np.repeat(np.arange(len(own)), [len(g) for g in own])
    return np.searchsorted(np.sort(seed), np.arange(len(seeds.hashes) + 1)), item[np.argsort(seed, kind="stable")]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[pd.DataFrame]:
    """The items in blocks of bounded size, so that any benchmark fits in the tasks' memory."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    for r in rows.toLocalIterator():
        block.append(r)
        size += len(r["text"].encode())
        if size >= BLOCK_BYTES:
            yield pd.DataFrame(block, columns=["item", "text"])
            block, size = [], 0
    if block:
        yield pd.DataFrame(block, columns=["item", "text"])


def _passages(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Stretches around seed places that lie less than an item's size apart."""
    for group in np.split(places, np.flatnonzero(np.diff(places) > size) + 1):
        yield int(group[0]) - size, int(group[-1]) + size


def _hits(first: np.ndarray, places: np.ndarray, seed: np.ndarray, starts: np.ndarray,
          items: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each text and item that share seeds, with the ascending places of those in the text."""
    size = starts[seed + 1] - starts[seed]
    at = np.repeat(places, size)
    item = items[np.arange(len(at)) + np.repeat(starts[seed] - np.cumsum(size) + size, size)]
    text = np.searchsorted(first, at, "right") - 1
    order = np.lexsort((at, item, text))
    at, item, text = at[order], item[order], text[order]
    cuts = np.flatnonzero((np.diff(item) != 0) | (np.diff(text) != 0)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
        if a < b:
            yield int(text[a]), int(item[a]), at[a:b]


def _search(shared: Broadcast, min_score: float) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    """The function that scores texts against one block of items."""
    def score(mine: np.ndarray, passage: np.ndarray) -> float:
        """The alignment score, or 0 where too few of the item's words occur to reach the least score."""
        there = set(passage.tolist())
        return align(mine, passage) if sum(w in there for w in mine.tolist()) >= min_score * len(mine) - 1e-6 else 0.0

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seeds, starts, items, item_words, names = shared.value
        for texts in batches:
            found: list[list] = [[] for _ in range(len(texts))]
            best = np.zeros(len(texts))
            for row, hashes, first, own in _hashed(pa.array(texts, pa.string(), from_pandas=True)):
                for text, item, at in _hits(first, *seeds.find(own), starts, items):
                    mine = item_words[item]
                    top = max(score(mine, hashes[max(a, first[text]) : min(b, first[text + 1])])
                              for a, b in _passages(at, len(mine)))
                    if top >= min_score:
                        found[row + text].append(names[item])
                        best[row + text] = max(best[row + text], top)
            yield pd.DataFrame({"items": found, "score": best})

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Add `leaked_items`, the benchmark items that a text holds, and `leak_score`, the best alignment's score.

    Words are compared without regard to the case of A-Z. Null, empty and very short texts hold nothing; items without
    a text or with fewer than 3 words are not searched for; repeated items are each reported; rows and other columns
    pass through, and an empty benchmark leaks nowhere. Columns that have the added names already are replaced.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    out = docs.withColumns({"leaked_items": F.array().cast(f"array<{kind}>"), "leak_score": F.lit(0.0)})
    for block in _blocks(benchmark, item_col, item_text_col):
        item_words, grams = _items(block)
        if not sum(map(len, grams)):
            continue
        seeds = Seeds(np.concatenate(grams))
        shared = docs.sparkSession.sparkContext.broadcast((seeds, *_owners(seeds, grams), item_words, block["item"].tolist()))

        look = F.pandas_udf(_search(shared, min_score), f"items array<{kind}>, score double")
        out = (out.withColumn("__leak", look(F.col(text_col).cast("string")))
               .withColumns({"leaked_items": F.concat("leaked_items", "__leak.items"),
                             "leak_score": F.greatest("leak_score", "__leak.score")}).drop("__leak"))
    return out
