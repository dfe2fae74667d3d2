"""Pack tokenised documents into training sequences of one length.

Documents are cut into pieces no longer than a sequence. Pieces are dealt at random into groups of a fixed expected
size, and first-fit decreasing packs each group on its own: the longest piece first, each into the first sequence with
room, which a tournament tree over the sequences' free room finds in logarithmic time.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import SPLIT, plain_ids, read_ranks
from .common import ROW_KEY, row_key, written

SEQUENCE = 2048
END_OF_TEXT = 1
GROUP_PIECES = 5_000


def read_added_tokens(path: str) -> dict[str, int]:
    """Tokens that stand for a whole string, such as an end mark, from the tokenizer file beside a rank file, if any."""
    beside = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(beside):
        return {}
    with open(beside, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def tokenize(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
             length: int = SEQUENCE, end: int = END_OF_TEXT, with_ids: bool = True,
             added: dict[str, int] | None = None) -> DataFrame:
    """Pieces of the token ids of every row: id, `start`, `length`, `ids_crc32`, `doc_tokens` and, if asked for, `ids`.

    The ids of a text are followed by `end`; a null text has that id only. Strings in `added` are one token each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added or {}))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        known, whole = shared.value
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens=whole)
        cut = re.compile("|".join(map(re.escape, sorted(whole, key=len, reverse=True)))) if whole else None

        def encode(text: str) -> list[int]:
            """Ids of a text, with one id for each added token."""
            ids, done = [], 0
            for token in cut.finditer(text) if cut else ():
                ids += [*plain_ids(coder, text[done : token.start()]), whole[token.group()]]
                done = token.end()
            return ids + plain_ids(coder, text[done:])

        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                at, rest, ids = [], [], []
                for i, text in enumerate(part.column(2).to_pylist()):
                    tokens = np.array([*encode(text or ""), end], "<u4")
                    for start in range(0, len(tokens), length):
                        piece = tokens[start : start + length]
                        at.append(i)
                        rest.append((start, len(piece), zlib.crc32(piece.tobytes()), len(tokens)))
                        if with_ids:
                            ids.append(piece.astype(np.int32))
                start, size, crc, total = np.array(rest, np.int64).T
                columns = [part.column(0).take(pa.array(at)), part.column(1).take(pa.array(at)), start, size, crc, total]
                names = [ROW_KEY, "id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names)

    return (docs.select(row_key(id_col, text_col), F.col(id_col), F.col(text_col).cast("string"))
            .mapInArrow(run, f"{ROW_KEY} long, id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
                        + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col))


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each item when each goes, in the order given, into the first bin with room for it."""
    leaves = 1
    while leaves < len(lengths):
        leaves *= 2
    room = [capacity] * (2 * leaves)  # node i has children 2i and 2i + 1 and holds the larger of their rooms
    bins = []
    for n in lengths:
        if n > capacity:
            raise ValueError(f"an item of {n} is larger than a bin")
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < n:
                node += 1
        bins.append(node - leaves)
        room[node] -= n
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return bins


def pack(pieces: DataFrame, length: int = SEQUENCE, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to every piece; pieces need the column `length` and a row key and start.

    Sequence ids are unique, not gapless. Groups hold `group_pieces` pieces on average whatever the corpus's size.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    spread = F.xxhash64(ROW_KEY, "start")
    dealt = pieces.withColumn("group", F.pmod(spread, F.lit(groups)))

    def fill(own: pa.Table) -> pa.Table:
        own = own.take(pc.sort_indices(own, [("length", "descending"), (ROW_KEY, "ascending"), ("start", "ascending")]))
        sizes, group = own["length"].to_numpy(), own["group"][0].as_py()
        bins = np.array(first_fit(sizes.tolist(), length), np.int64)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offset = np.empty_like(sizes)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return (own.drop_columns("group").append_column("sequence_id", pa.array(bins + (group << 32)))
                .append_column("offset", pa.array(offset)))

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(fill, f"{out}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int] | str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", length: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Tokenise all rows and pack them into sequences of at most `length` tokens.

    One row for each piece: id, `start` in its document, `length`, `ids_crc32`, `doc_tokens`, the `ids` if asked for,
    `sequence_id` and `offset` there. A null or empty text is one token; long texts give several pieces; repeated
    rows and null ids are packed like others; no other column is read; an empty table gives no rows. `ranks` defaults
    to the file byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names, and may be another file's path. Tokens
    that the .json file of that name adds, such as <|endoftext|>, are encoded as one id.
    """
    added = {}
    if not isinstance(ranks, dict):
        path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        ranks, added = read_ranks(path), read_added_tokens(path)
    cut = written(tokenize(docs, ranks, id_col, text_col, length, with_ids=with_ids, added=added), "token-pieces")
    return pack(cut, length).drop(ROW_KEY)
