"""Encode texts as pieces of a supplied subword vocabulary.

The vocabulary becomes a trie that follows a word letter by letter and remembers the last piece that ended on the way, so
the longest piece is found without trying each length. Frequent words are looked up once per task.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import bounded_rows

#: A run of letters and digits is a word, and so is any other character but white space.
WORD = re.compile(r"[^\W_]+|\S")
CONTINUED = "##"
PAD, UNKNOWN, START, END = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
MAX_PIECES = 1_000_000


class SubwordEncoder:
    """Greedy longest-match segmentation of words over a vocabulary {piece: id}."""

    def __init__(self, pieces: dict[str, int]):
        self.ids = pieces
        self.first: dict = {}  # tries: letter -> node; the empty key holds the id of a piece that ends there
        self.later: dict = {}
        for piece, number in pieces.items():
            continued = piece.startswith(CONTINUED) and piece != CONTINUED
            node = self.later if continued else self.first
            for letter in piece[len(CONTINUED) :] if continued else piece:
                node = node.setdefault(letter, {})
            node[""] = number
        self.word_ids = lru_cache(1 << 17)(self.segment)

    def segment(self, word: str) -> tuple[int, ...]:
        """Ids of a word's pieces; the unknown id alone if some rest of it has no piece."""
        found, at = [], 0
        while at < len(word):
            node, end, number = self.later if at else self.first, at, None
            for i in range(at, len(word)):
                node = node.get(word[i])
                if node is None:
                    break
                if "" in node:
                    end, number = i + 1, node[""]
            if number is None:
                return (self.ids[UNKNOWN],)
            found.append(number)
            at = end
        return tuple(found)

    def text_ids(self, text: str) -> list[int]:
        """Ids of a whole text between the start and end marks, neither cut nor padded."""
        ids = [self.ids[START]]
        for word in WORD.findall(text):
            ids += self.word_ids(word) if len(word) <= 64 else self.segment(word)
        return [*ids, self.ids[END]]


def encode_column(vocabulary: DataFrame, text: str = "text_norm", max_len: int = 96) -> Column:
    """A struct of `ids` and attention `mask`, both `max_len` long, and `n_pieces`, the length before cutting.

    `vocabulary` has the columns token and id. A text that is too long loses its last pieces but keeps the end mark; a null
    text is encoded like an empty one.
    """
    rows = bounded_rows(vocabulary.select("token", "id"), MAX_PIECES, "the subword vocabulary")
    shared = vocabulary.sparkSession.sparkContext.broadcast({r["token"]: r["id"] for r in rows})
    kept: list[SubwordEncoder] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(SubwordEncoder(shared.value))
        encoder = kept[0]
        ids = np.full((len(texts), max_len), encoder.ids[PAD], np.int32)
        length = np.zeros(len(texts), np.int32)
        for row, value in enumerate(texts.to_pylist()):
            found = encoder.text_ids(value or "")
            length[row] = len(found)
            if len(found) > max_len:
                found[max_len - 1 :] = [encoder.ids[END]]
            ids[row, : len(found)] = found
        mask = (np.arange(max_len) < length[:, None]).astype(np.int32)
        edges = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * max_len)
        lists = [pa.ListArray.from_arrays(edges, pa.array(m.ravel())) for m in (ids, mask)]
        return pa.StructArray.from_arrays([*lists, pa.array(length)], ["ids", "mask", "n_pieces"])

    return F.arrow_udf(encode, "ids array<int>, mask array<int>, n_pieces int")(F.col(text))


def subword_encode(reviews: DataFrame, vocabulary: DataFrame, text: str = "text_norm", max_len: int = 96) -> DataFrame:
    """Add `ids`, `mask` and `n_pieces` to every row; see `encode_column`."""
    coded = reviews.withColumn("_coded", encode_column(vocabulary, text, max_len))
    return coded.select(*reviews.columns, "_coded.*")
