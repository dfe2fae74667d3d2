"""Count the tokens of documents under a unigram model without building the tokens.

Distinct pre-tokens of a piece of text form a trie. The best segmentation score of a prefix is computed once for the
trie node, whatever number of words share it, level by level over all nodes at once. A word's last node holds its
token count, and a document's count is the sum over its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import EXACT, pieces, prefix_hashes, span_hashes, words

WORD_START = "\u2581".encode()
COUNT_BITS = 24
FILTER_BITS = 20


@dataclass(frozen=True)
class Lexicon:
    """Weight of each token, found by the hash of its bytes.

    A weight is the token's scaled log-probability times 2**24, less one. Sums of weights thus order segmentations by
    probability and then by fewer tokens, and their low bits hold the number of tokens.
    """

    hashes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    byte_weight: int

    @staticmethod
    def weight(log_probability: float) -> int:
        return (round(log_probability * 1000) << COUNT_BITS) - 1

    @classmethod
    def of(cls, scores: dict[bytes, float], byte_score: float) -> Lexicon:
        """A lexicon of tokens' log-probabilities; any single byte that is no token costs `byte_score`."""
        tokens = sorted(t for t in scores if t)
        ends = np.cumsum([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), np.uint8)
        hashes = span_hashes(prefix_hashes(data, EXACT), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)
        order = np.argsort(hashes)
        return cls(hashes[order], np.array([cls.weight(scores[t]) for t in tokens], np.int64)[order],
                   np.unique([len(t) for t in tokens]), cls.weight(byte_score))


def read_lexicon(path: str) -> Lexicon:
    """The tokens of a sentencepiece file, most frequent first, with log-probabilities by Zipf's law.

    The file has merge ranks instead of probabilities; a token of rank r gets -log(r + 1) less the law's constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [model.id_to_piece(i).encode() for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    constant = np.log(np.log(len(tokens)) + 0.5772)
    return Lexicon.of({t: -np.log(r + 1) - constant for r, t in enumerate(tokens)}, -2 * np.log(len(tokens)) - constant)


def word_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Tokens in the best segmentation of each word; `data` has the distinct words' bytes."""
    sums = prefix_hashes(data, EXACT)
    near = np.zeros(1 << FILTER_BITS, bool)
    mask = np.uint64((1 << FILTER_BITS) - 1)
    near[lexicon.hashes & mask] = True
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")  # words that reach a depth come first
    starts, sizes = starts[order], sizes[order]
    out = np.zeros(len(starts), np.int64)
    longest = int(lexicon.sizes.max(initial=1))
    nodes: dict[int, tuple[np.ndarray, np.ndarray]] = {0: (np.zeros(len(starts), np.int64), np.zeros(1, np.int64))}
    for depth in range(1, int(sizes.max(initial=0)) + 1):
        active = int(np.searchsorted(-sizes, -depth, "right"))
        prefix = span_hashes(sums, starts[:active], starts[:active] + depth)
        _, one, node_of = np.unique(prefix, return_index=True, return_inverse=True)
        end = starts[one] + depth
        above = nodes[depth - 1]
        best = above[1][above[0][one]] + lexicon.byte_weight
        for size in lexicon.sizes[lexicon.sizes <= depth]:
            h = span_hashes(sums, end - size, end)
            at = np.flatnonzero(near[h & mask])
            place = np.minimum(np.searchsorted(lexicon.hashes, h[at]), len(lexicon.hashes) - 1)
            hit = lexicon.hashes[place] == h[at]
            at, place = at[hit], place[hit]
            node, score = nodes[depth - int(size)]
            best[at] = np.maximum(best[at], score[node[one[at]]] + lexicon.weights[place])
        nodes[depth] = node_of, best
        nodes.pop(depth - longest, None)
        done = int(np.searchsorted(-sizes, -depth, "left"))
        out[done:active] = -best[node_of[done:active]] & ((1 << COUNT_BITS) - 1)
    back = np.empty_like(out)
    back[order] = out
    return back


def count_tokens(docs: DataFrame, lexicon: Lexicon | str | None = None, text_col: str = "text") -> DataFrame:
    """Add `n_tokens`, the tokens of a column's text, and `n_pretokens`, its words.

    Words are runs of other characters than ASCII white space and begin with the word-start sign. A null or empty text
    has none; rows and other columns pass through, and those that have the added names already are replaced. `lexicon` defaults to the file piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names, and may be another file's path.
    """
    if not isinstance(lexicon, Lexicon):
        lexicon = read_lexicon(lexicon or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            tokens, n_words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in pieces(pa.array(texts, pa.string(), from_pandas=True)):
                starts, ends, first = words(data, offsets)
                _, one, which = np.unique(span_hashes(prefix_hashes(data, EXACT), starts, ends), return_index=True,
                                          return_inverse=True)
                raw = data.tobytes()
                distinct = b"".join(WORD_START + raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist()))
                size = ends[one] - starts[one] + len(WORD_START)
                end = np.cumsum(size)
                counts = word_tokens(np.frombuffer(distinct, np.uint8), end - size, end, shared.value)
                total = np.concatenate([[0], np.cumsum(counts[which])])
                tokens.append(np.diff(total[first]))
                n_words.append(np.diff(first))
            yield pd.DataFrame({"n_tokens": np.concatenate(tokens), "n_pretokens": np.concatenate(n_words)})

    count = F.pandas_udf(run, "n_tokens long, n_pretokens long")
    return (docs.withColumn("__count", count(F.col(text_col).cast("string")))
            .withColumns({"n_tokens": F.col("__count.n_tokens"), "n_pretokens": F.col("__count.n_pretokens")})
            .drop("__count"))
