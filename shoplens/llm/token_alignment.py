"""Align the tokens of two tokenizers over the same bytes.

Tokens are placed by the byte offsets at which they end. Offsets at which tokens of both sides end cut a text into groups,
and tokens whose bytes overlap are linked. How many documents of the corpus link two ids tells how well they correspond.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import SPLIT, plain_ids, read_ranks
from .common import written

#: Linked pairs whose counts are broadcast at once: 128 MB. More are looked up in several passes over the stored ids.
PAIRS_AT_ONCE = 8_000_000
#: Tokens aligned at once, unless a single text has more.
TOKENS_AT_ONCE = 200_000
TOKENS = "id {kind}, a binary, b binary, n_best long, count_sum long"


@dataclass(frozen=True)
class Sides:
    """The files of both tokenizers, as bytes, so that tasks need no shared folder."""

    ranks: dict[bytes, int]
    pieces: bytes

    def kinds(self) -> tuple[str, str]:
        """Number types that ids are stored as, in as few bytes as the vocabularies allow."""
        return tuple("<u2" if size <= 2**16 else "<u4" for size in (max(self.ranks.values()) + 1, self.model().get_piece_size()))

    def piece_bytes(self) -> list[bytes]:
        """Bytes of each piece: white-space marks as spaces, byte pieces as their byte."""
        model = self.model()
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
                for i, name in enumerate(names)]

    def model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)


def read_sides(rank_file: str | None = None, piece_file: str | None = None) -> Sides:
    """Read a byte-level rank file and a piece model, by default those in the folder that TOKENIZER_DIR names."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(piece_file, "rb") as file:
        return Sides(read_ranks(rank_file), file.read())


def encode_both(docs: DataFrame, sides: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """Ids of each text by both tokenizers, a space put before it; none where the bytes of one side differ from the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=sides.value.ranks, special_tokens={})
        model, pieces = sides.value.model(), sides.value.piece_bytes()
        a_kind, b_kind = sides.value.kinds()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                a, b = [], []
                for text in part.column(1).to_pylist():
                    own = model.encode(text) if text else []
                    same = bool(text) and b"".join(map(pieces.__getitem__, own)) == b" " + text.encode()
                    a.append(np.array(plain_ids(coder, " " + text), a_kind).tobytes() if same else b"")
                    b.append(np.array(own, b_kind).tobytes() if same else b"")
                zeros = np.zeros(len(part), np.int64)
                yield pa.record_batch([part.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary()), zeros, zeros],
                                      ["id", "a", "b", "n_best", "count_sum"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, TOKENS.format(kind=kind))


def gallop(keys: np.ndarray, values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of the ascending `values` lie below each key, searched from `start`.

    Steps of doubling width lead from there to a range that holds the answer; halving the range finds it. All keys move
    together.
    """
    low, high = start.copy(), start.copy()
    open_ = np.flatnonzero(low > 0)
    step = 1
    while len(open_ := open_[values[low[open_] - 1] >= keys[open_]]):
        high[open_] = low[open_] - 1
        low[open_] = np.maximum(low[open_] - step, 0)
        open_ = open_[low[open_] > 0]
        step *= 2
    open_ = np.flatnonzero(high < len(values))
    step = 1
    while len(open_ := open_[values[high[open_]] < keys[open_]]):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(values))
        open_ = open_[high[open_] < len(values)]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = values[middle] < keys[open_]
        low[open_] = np.where(below, middle + 1, low[open_])
        high[open_] = np.where(below, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


@dataclass(frozen=True)
class Alignment:
    """Aligned tokens of several texts in a row; offsets and places count through all of them."""

    a_common: np.ndarray  # whether a token of the other side ends where this one ends
    b_common: np.ndarray
    link_a: np.ndarray  # places of linked tokens
    link_b: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> Alignment:
    """Align tokens by their sizes in bytes; `a_first` and `b_first` are the places at which texts begin, with the end.

    Every text has the same bytes on both sides, so its end is common and no link crosses it.
    """
    if len(a_sizes) > len(b_sizes):
        other = align(b_sizes, a_sizes, b_first, a_first)
        return Alignment(other.b_common, other.a_common, other.link_b, other.link_a)
    keys, values = np.cumsum(a_sizes), np.cumsum(b_sizes)
    if not len(keys):
        none = np.zeros(0, np.int64)
        return Alignment(none.astype(bool), none.astype(bool), none, none)
    # A token of the shorter list is looked for where its text's tokens would put it if both sides' were equally long.
    text = np.repeat(np.arange(len(a_first) - 1), np.diff(a_first))
    ratio = np.diff(b_first) / np.maximum(np.diff(a_first), 1)
    start = (b_first[:-1][text] + (np.arange(len(keys)) - a_first[:-1][text]) * ratio[text]).astype(np.int64)
    last = gallop(keys, values, start)  # the token of the longer list that holds this one's last byte
    common = values[last] == keys
    first = np.concatenate([[0], (last + common)[:-1]])
    count = last - first + 1
    link_a = np.repeat(np.arange(len(keys)), count)
    link_b = np.arange(len(link_a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    b_common = np.zeros(len(values), bool)
    b_common[last[common]] = True
    return Alignment(common, b_common, link_a, link_b)


@dataclass(frozen=True)
class Slice:
    """Rows of encoded texts with their aligned tokens."""

    rows: pa.RecordBatch
    a: np.ndarray
    b: np.ndarray
    a_first: np.ndarray
    b_first: np.ndarray
    aligned: Alignment
    link_text: np.ndarray
    pairs: np.ndarray  # each link's ids as one number


def stored_ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows in a row, and the places at which rows begin, with the end."""
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
    return data.view(kind), (edges - edges[0]) // np.dtype(kind).itemsize


def aligned_slices(batches: Iterator[pa.RecordBatch], sides: Broadcast) -> Iterator[Slice]:
    """Cut encoded rows into slices of bounded size and align them."""
    ranks, pieces = sides.value.ranks, sides.value.piece_bytes()
    a_size = np.zeros(max(ranks.values()) + 1, np.int64)
    a_size[list(ranks.values())] = [len(token) for token in ranks]
    b_size = np.array([len(piece) for piece in pieces], np.int64)
    kinds = sides.value.kinds()
    for batch in batches:
        if not len(batch):
            continue
        ends = stored_ids(batch.column("a"), kinds[0])[1][1:]
        cuts = np.searchsorted(ends, np.arange(TOKENS_AT_ONCE, ends[-1], TOKENS_AT_ONCE)) + 1
        edges = sorted({0, *cuts.tolist(), len(batch)})
        for at, to in zip(edges, edges[1:]):
            rows = batch.slice(at, to - at)
            flat, firsts = zip(*(stored_ids(rows.column(side), kind) for side, kind in zip("ab", kinds)))
            aligned = align(a_size[flat[0]], b_size[flat[1]], *firsts)
            text = np.repeat(np.arange(len(rows)), np.diff(firsts[0]))[aligned.link_a]
            pairs = flat[0][aligned.link_a].astype(np.int64) * len(b_size) + flat[1][aligned.link_b]
            yield Slice(rows, *flat, *firsts, aligned, text, pairs)


def count_pairs(tokens: DataFrame, sides: Broadcast) -> DataFrame:
    """In how many rows each pair of ids is linked: (pair, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in aligned_slices(batches, sides):
            rows = max(len(part.rows), 1)
            once = pd.unique(part.pairs * rows + part.link_text)
            place, pairs = pd.factorize(once // rows)
            yield pa.record_batch([pairs, np.bincount(place, minlength=len(pairs))], ["pair", "n"])

    return tokens.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class PairCounts:
    """Part of the pairs' counts: those with `pair % parts == part`.

    `pairs` are the ones that more than one row links, in order, with their counts `n`; others count 1. `best` holds the
    highest count of each first id over all parts.
    """

    pairs: np.ndarray
    n: np.ndarray
    best: np.ndarray
    b_size: int
    part: int
    parts: int

    def sums(self, own: Slice) -> tuple[np.ndarray, np.ndarray]:
        """`n_best` and `count_sum` of each row, with what its links in this part add."""
        back, pairs = pd.factorize(own.pairs)
        n = np.ones(len(pairs), np.int64)
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            n = np.where(self.pairs[at] == pairs, self.n[at], 1)
        mine = pairs % self.parts == self.part
        weights = [mine & (n == self.best[pairs // self.b_size]), np.where(mine, n, 0)]
        edges = np.searchsorted(own.link_text, np.arange(len(own.rows) + 1))
        added = [np.diff(np.concatenate([[0], np.cumsum(w[back], dtype=np.int64)])[edges]) for w in weights]
        return tuple(own.rows.column(c).to_numpy() + a for c, a in zip(("n_best", "count_sum"), added))


def add_counts(tokens: DataFrame, sides: Broadcast, counts: Broadcast) -> DataFrame:
    """Add one part of the counts to the sums that encoded rows carry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in aligned_slices(batches, sides):
            yield pa.record_batch([*own.rows.columns[:3], *counts.value.sums(own)], own.rows.schema.names)

    return tokens.mapInArrow(run, tokens.schema)


def digit_table(size: int) -> np.ndarray:
    """Decimal digits of all ids below `size`, as bytes in rows padded with zeros in front."""
    ids = np.arange(size)[:, None]
    powers = 10 ** np.arange(len(str(max(size - 1, 0))) - 1, -1, -1)
    return np.where((ids < powers) & (powers > 1), 0, ids // powers % 10 + ord("0")).astype(np.uint8)


def group_texts(part: Slice, digits: np.ndarray) -> list[bytes]:
    """The groups of each row: ids of both sides parted by a bar, groups by a semicolon; b'' without tokens."""
    a_group, b_group = (np.cumsum(c) - c for c in (part.aligned.a_common, part.aligned.b_common))
    groups = int(part.aligned.a_common.sum())
    a_before = np.concatenate([[0], np.cumsum(np.bincount(a_group, minlength=groups))])
    b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=groups))])
    table = np.zeros((len(part.a) + len(part.b), digits.shape[1] + 1), np.uint8)
    for ids, common, end, place in (
            (part.a, part.aligned.a_common, "|", np.arange(len(part.a)) + b_before[a_group]),
            (part.b, part.aligned.b_common, ";", np.arange(len(part.b)) + a_before[b_group + 1])):
        table[place, :-1] = digits[ids]
        table[place, -1] = np.where(common, ord(end), ord(","))
    lengths = np.concatenate([[0], np.cumsum(np.count_nonzero(table, axis=1))])
    text = table[table != 0].tobytes()
    at = lengths[part.a_first + part.b_first]
    return [text[start : max(end - 1, start)] for start, end in zip(at, at[1:])]


def align_tokenizers(docs: DataFrame, sides: Sides | None = None, id_col: str = "doc_id", text_col: str = "text",
                     with_groups: bool = True, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of every text: one row for each row, with its id, `n_a` and `n_b` tokens, `n_groups`, `n_links`,
    `n_best` links whose ids' count is the highest of the first id, the links' `count_sum`, and `groups_sha256`.

    With `with_groups`, also `groups`, which the hash is taken of: ids as in `a1,a2|b1;a3|b2,b3`. Null and empty texts,
    and those that a tokenizer does not give back byte for byte, have no tokens: all numbers are 0 and the texts ''. Long
    texts are aligned whole. Each repeated row counts as a document. Null ids stay null, no other column is read, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(sides or read_sides())
    tokens = written(encode_both(docs, shared, id_col, text_col), "aligned-tokens")
    pairs = written(count_pairs(tokens, shared), "linked-pairs")
    b_size = len(shared.value.piece_bytes())
    best = np.zeros(max(shared.value.ranks.values()) + 1, np.int64)
    # one row for each id of the first vocabulary
    for row in pairs.groupBy(F.expr(f"pair div {b_size}").alias("a")).agg(F.max("n").alias("n")).collect():
        best[row["a"]] = row["n"]
    common = pairs.filter("n > 1")
    parts = max(1, -(-common.count() // pairs_at_once))
    for part in range(parts):
        own = common.filter(F.col("pair") % parts == part).orderBy("pair").toArrow()
        counts = spark.sparkContext.broadcast(PairCounts(
            *[own[c].to_numpy().astype(np.int64) for c in ("pair", "n")], best, b_size, part, parts))
        if part < parts - 1:
            tokens = written(add_counts(tokens, shared, counts), "aligned-tokens")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = digit_table(max(len(best), b_size))
        for own in aligned_slices(batches, shared):
            texts = group_texts(own, digits)
            ends = np.concatenate([[0], np.cumsum(own.aligned.a_common)])[own.a_first]
            columns = [own.rows.column("id"), np.diff(own.a_first), np.diff(own.b_first), np.diff(ends),
                       np.bincount(own.link_text, minlength=len(own.rows)), *counts.value.sums(own),
                       pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts])]
            if with_groups:
                columns.append(pa.array([t.decode() for t in texts]))
            yield pa.record_batch(columns, names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] + ["groups"] * with_groups
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", groups_sha256 string" + ", groups string" * with_groups
    return tokens.mapInArrow(describe, schema).withColumnRenamed("id", id_col)
