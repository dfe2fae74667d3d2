"""Remove every long byte string that also occurs elsewhere in the corpus.

The method is a radix sort of suffixes that stops at the threshold: a group of suffixes that agree in their first
`threshold` bytes is a repeated window, and its order beyond that depth never matters. Passes go from the most
significant digit down, and suffixes that are alone in their group leave the sort.

Digits are read from an anchor outward. The anchor of a window is its smallest hashed 32-byte string, which depends
on the window's bytes only, so equal windows have equal anchors at equal offsets. Neighbouring windows share an
anchor, so the first pass sorts one row for about 85 windows. Only windows whose anchors all occur elsewhere reach
the second pass, which compares them to full depth within the tasks that hold their anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ROW_KEY, row_key, task_count
from .text_arrays import EXACT, mix, pieces, powers, prefix_hashes, span_hashes

ANCHOR_BYTES = 32
THRESHOLD = 200
#: Bytes around anchors that are compared at once.
SLICE_BYTES = 3 << 20
TOP = np.iinfo(np.uint64).max
PLACE = np.uint64(0xFFFFFFFF)


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values the index of its smallest, the first of equals.

    Values are compared by their upper half; each block's running minima from both ends give all runs.
    """
    if len(h) > 1 << 31:
        raise ValueError("a text of over 2 GB")
    keys = np.full(-(-len(h) // width) * width, TOP, np.uint64)
    keys[: len(h)] = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64)
    keys = keys.reshape(-1, width)
    after = np.minimum.accumulate(keys, axis=1).ravel()
    before = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(h) - width + 1
    return (np.minimum(before[:n], after[width - 1 : width - 1 + n]) & PLACE).astype(np.int64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text, first and last start, anchor's place and hash."""
    n = len(data) - threshold + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    sums = prefix_hashes(data, EXACT)
    at = len(data) - ANCHOR_BYTES + 1
    hashes = mix((sums[ANCHOR_BYTES:] - sums[:at]) * powers(len(sums))[1][:at])
    anchor = _least(hashes, threshold - ANCHOR_BYTES + 1)
    new = np.empty(n, bool)
    new[0] = True
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:])
    edges = np.concatenate([offsets[:-1], offsets[1:] - threshold + 1])
    new[edges[(edges >= 0) & (edges < n)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    text = np.searchsorted(offsets, first, "right") - 1
    whole = last + threshold <= offsets[text + 1]
    first, last, text = first[whole], last[whole], text[whole]
    return text, first, last, anchor[first], hashes[anchor[first]]


def _first_pass(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each distinct anchor of a piece, with its number and the windows of one."""
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in pieces(batch.column(1)):
                text, first, last, _, h = anchored_runs(data, offsets, threshold)
                h, one, n = np.unique(h, return_index=True, return_counts=True)
                start = offsets[text[one]]
                yield pa.record_batch(
                    [h.view(np.int64), n, keys[row + text[one]], ((first[one] - start) << 32) | (last[one] - start)],
                    ["anchor", "n", ROW_KEY, "single"])

    return run


def _alive(lengths: np.ndarray, offsets: np.ndarray, single: pa.Array, row: int, total: int) -> np.ndarray:
    """Marks the window starts of a piece that no interval of `single` covers."""
    lists = single.slice(row, len(lengths))
    packed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.nan_to_num(np.asarray(lists.value_lengths().to_numpy(zero_copy_only=False), np.float64)).astype(np.int64)
    base = np.repeat(offsets[:-1], sizes)
    change = np.zeros(total + 2, np.int32)
    np.add.at(change, base + (packed >> 32), 1)
    np.add.at(change, base + (packed & 0xFFFFFFFF) + 1, -1)
    return np.cumsum(change[:total]) == 0


def _second_pass_rows(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around each anchor whose windows may repeat; equal strings of a piece go once, as a pair."""
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in pieces(batch.column(1)):
                text, first, last, _, h = anchored_runs(data, offsets, threshold)
                if not len(text):
                    continue
                alive = np.concatenate([[0], np.cumsum(_alive(np.diff(offsets), offsets, batch.column(2), row, len(data)))])
                at = np.flatnonzero(alive[last + 1] > alive[first])
                if not len(at):
                    continue
                # shrink each run to its first and last living window
                text, h = text[at], h[at]
                first, last = (np.searchsorted(alive, alive[first[at]], "right") - 1,
                               np.searchsorted(alive, alive[last[at] + 1], "left") - 1)
                whole = span_hashes(prefix_hashes(data, EXACT), first, last + threshold)
                _, one, n = np.unique(whole, return_index=True, return_counts=True)
                first, last, text, h = first[one], last[one], text[one], h[one]
                sizes = last + threshold - first
                ends = np.concatenate([[0], np.cumsum(sizes)])
                taken = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
                around = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)),
                                                                         pa.py_buffer(taken)])
                yield pa.record_batch([h.view(np.int64), keys[row + text], first - offsets[text], n > 1, around],
                                      ["anchor", ROW_KEY, "first", "pair", "around"])

    return run


def _singles(anchors, keys, firsts, pairs, around: pa.Array, threshold: int) -> pa.RecordBatch:
    """Runs of windows that occur once among `around`."""
    ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends -= ends[0]
    sums = prefix_hashes(data, EXACT)
    counts = np.diff(ends) - threshold + 1
    before = np.concatenate([[0], np.cumsum(counts)])
    own = np.repeat(np.arange(len(around)), counts)
    start = np.arange(before[-1]) + (ends[:-1] - before[:-1])[own]
    h = span_hashes(sums, start, start + threshold) ^ anchors.view(np.uint64)[own]
    order = np.argsort(h)
    ranked = h[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    single = np.zeros(len(h), bool)
    single[order] = ~(same[1:] | same[:-1])
    single &= ~pairs[own]
    at = np.flatnonzero(single)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (own[at[1:]] != own[at[:-1]])
    lo = at[new]
    hi = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
    row = own[lo]
    place = firsts[row] - before[row]
    return pa.record_batch([keys[row], ((place + lo) << 32) | (place + hi)], [ROW_KEY, "single"])


def _second_pass(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare windows to full depth; rows come sorted by anchor, so a slice ends between two anchors."""
        held: list[pa.RecordBatch] = []
        size = 0

        def finish() -> pa.RecordBatch:
            anchors, keys, firsts, pairs, around = (pa.concat_arrays([b.column(i) for b in held]) for i in range(5))
            return _singles(anchors.to_numpy(), keys.to_numpy(), firsts.to_numpy(), pairs.to_numpy(zero_copy_only=False),
                            around, threshold)

        for batch in batches:
            anchors = batch.column(0).to_numpy()
            held.append(batch)
            size += batch.column(4).nbytes
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if size > SLICE_BYTES and cut:
                rest = batch.slice(cut)
                held[-1] = batch.slice(0, cut)
                yield finish()
                held, size = [rest], rest.column(4).nbytes
        if sum(map(len, held)):
            yield finish()

    return run


def _remove(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                n = len(offsets) - 1
                repeated = _alive(np.diff(offsets), offsets, batch.column(2), row, len(data))
                late = np.repeat(np.maximum(offsets[1:] - threshold + 1, offsets[:-1]), np.diff(offsets))
                repeated &= np.arange(len(data)) < late
                at = np.flatnonzero(repeated)
                change = np.zeros(len(data) + 1, np.int32)
                change[at] += 1
                change[at + threshold] -= 1
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = offsets[1:-1]
                inner = inner[inner < len(data)]
                begins[inner] = gone[inner]
                total, spans = np.concatenate([[0], np.cumsum(gone)]), np.concatenate([[0], np.cumsum(begins)])
                kept = data[~gone].tobytes()
                cut = offsets - total[offsets]
                texts = [kept[a:b] for a, b in zip(cut[:-1], cut[1:])]
                yield pa.record_batch(
                    [pa.array(batch.column(3).slice(row, n)), pa.array(np.diff(offsets)),
                     pa.array(np.diff(total[offsets])), pa.array(np.diff(spans[offsets])),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array(texts, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: int = THRESHOLD) -> DataFrame:
    """Remove each byte that a string of `threshold` bytes covers which also starts anywhere else in `docs`.

    Texts are UTF-8 bytes; overlapping occurrences and those in the same text count, and strings never cross texts.
    Returns for each row its id, `n_bytes`, `n_removed`, `n_spans` (removed runs), `kept_sha256` and `kept`, the
    remaining bytes; a cut can fall inside a character. A null text counts as empty, a text below the threshold stays
    whole, repeated rows are copies of each other, ids may be null or repeated, and other columns are not read.
    """
    if threshold < 2 * ANCHOR_BYTES:
        raise ValueError(f"the threshold is {2 * ANCHOR_BYTES} bytes at least")
    texts = docs.select(row_key(id_col, text_col).alias(ROW_KEY), F.col(text_col).cast("string").alias("text"),
                        F.col(id_col).alias("id"))
    anchors = texts.select(ROW_KEY, "text").mapInArrow(_first_pass(threshold), f"anchor long, n long, {ROW_KEY} long, single long")
    alone = (anchors.groupBy("anchor")
             .agg(F.sum("n").alias("n"), F.first(ROW_KEY).alias(ROW_KEY), F.first("single").alias("single"))
             .filter("n = 1").groupBy(ROW_KEY).agg(F.collect_list("single").alias("single")).checkpoint())

    # both joins read the same columns of the texts, so Spark shuffles them once
    around = (texts.join(alone, ROW_KEY, "left").select(ROW_KEY, "text", "single", "id")
              .mapInArrow(_second_pass_rows(threshold), f"anchor long, {ROW_KEY} long, first long, pair boolean, around binary"))
    deep = (around.repartition(task_count(docs), "anchor").sortWithinPartitions("anchor")
            .mapInArrow(_second_pass(threshold), f"{ROW_KEY} long, single long"))
    single = (deep.groupBy(ROW_KEY).agg(F.collect_list("single").alias("single")).unionByName(alone)
              .groupBy(ROW_KEY).agg(F.flatten(F.collect_list("single")).alias("single")))
    kind = docs.schema[id_col].dataType.simpleString()
    return (texts.join(single, ROW_KEY, "left").select(ROW_KEY, "text", "single", "id")
            .mapInArrow(_remove(threshold), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))
