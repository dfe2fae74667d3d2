"""Token alignment, source mixing and whitening against brute force; all texts and vectors are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.packing import pack_documents
from shoplens.llm.source_mix import plan_mix, share_targets, take_mix
from shoplens.llm.symmetric_eigen import leading_eigenpairs
from shoplens.llm.token_alignment import align, align_tokenizers, gallop
from shoplens.llm.whitening import whiten_embeddings

TEXTS = ["The cat sat on the mat.", "the mat, the cat", "naïve café — 北京 😀", " leading space", "a\tb\n\nc  d   ", "<|endoftext|> <s> </s>",
         "▁under", "x\x00y", "", None, "word " * 300, "a" + " " * 12_000 + "b", "The cat sat on the mat."]


def byte_decoder():
    """Byte-level vocabularies show each byte as one character: printable ones as they are, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def brute_alignment(texts):
    """Alignment by the tokenizer files' own libraries and loops over all pairs of tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_decoder()
    rows, held = [], Counter()
    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := second.id_to_piece(i)) else p.replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        if text and not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            a = b = []
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens], dtype=int).tolist()
            spans.append([(i, e - len(t), e) for (i, t), e in zip(tokens, ends)])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[i for i, s, e in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
        links, lo = [], 0
        for i, s, e in spans[0]:
            while lo < len(b) and spans[1][lo][2] <= s:
                lo += 1
            at = lo
            while at < len(b) and spans[1][at][1] < e:
                links.append((i, spans[1][at][0]))
                at += 1
        held.update(set(links))
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    out = []
    for n_a, n_b, groups, links in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return out


@pytest.mark.parametrize("pairs_at_once", [8_000_000, 5])
def test_alignment_equals_brute_force(spark, pairs_at_once):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice("ab cé.\n") for _ in range(rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs, pairs_at_once=pairs_at_once).collect()}
    assert [got[i] for i in range(len(texts))] == brute_alignment(texts)


def test_alignment_of_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    assert align_tokenizers(docs.limit(0)).collect() == []
    rows = align_tokenizers(docs).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["count_sum"] == 2 * rows[0]["n_links"]


def test_galloping_search_counts_smaller_values():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.integers(1, 9, 500))
    keys = np.sort(rng.integers(0, values[-1] + 5, 300))
    for start in (np.zeros(300, int), np.full(300, 500), rng.integers(0, 501, 300)):
        assert (gallop(keys, values, start) == np.searchsorted(values, keys)).all()
    nothing = np.zeros(0, int)
    assert len(align(nothing, nothing, np.zeros(1, int), np.zeros(1, int)).link_a) == 0


def test_packing_takes_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b<|endoftext|>")], "doc_id long, text string")
    rows = pack_documents(docs, with_ids=False).collect()
    assert sum(r["length"] for r in rows) == rows[0]["doc_tokens"]


def test_targets_are_shared_again_above_the_limit(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 500), (None, 0), ("d", 90)]
    got = {r["source"]: r["target"] for r in share_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights, limit = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, {s: 3.0 * n for s, n in sizes}
    want, left, open_ = {}, 1600.0, set(weights)
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > limit[s]}
        if not over:
            break
        want |= {s: limit[s] for s in over}
        left -= sum(limit[s] for s in over)
        open_ -= over
    want |= share
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(1600)


def test_mix_takes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(1.3) * 20), rng.choice(["a", "a", "a", "b", "c", "d", None]), "x") for i in range(3000)]
    rows += [(None, None, "a", "x"), (7, "", "e", "x"), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")
    planned = plan_mix(docs.repartition(7)).cache()
    assert planned.count() == len(rows) and planned.columns == docs.columns
    for r in planned.groupBy("source").agg(F.first("mix.target").alias("target"), F.max("mix.copies").alias("copies"),
                                           F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken")).collect():
        assert r["copies"] <= 3 and abs(r["taken"] - r["target"]) <= 0.01 * r["target"]
    again = plan_mix(docs.repartition(2))
    assert sorted(map(str, planned.collect())) == sorted(map(str, again.collect()))
    assert take_mix(planned).count() == planned.agg(F.sum("mix.copies")).first()[0]
    assert plan_mix(docs.limit(0)).collect() == []


@pytest.mark.parametrize("values", [[5.0, 3.0, 3.0, 3.0, 1.0, 0.5], [2.0] * 6, [1.0, 1e-3, 1e-6, 0.0, 0.0, 0.0], [4.0], [4.0, 4.0], [0.0] * 3])
def test_eigenpairs_of_known_matrices(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 4)
    k = min(4, len(values))
    assert np.allclose(found, values[:k], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-13) and np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-13)


def test_whitening_equals_dense_computation(spark):
    rng = np.random.default_rng(2)
    base = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).tolist()
    odd = [None, [], [1.0, None] + [0.0] * 18, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0] * 3]
    rows = list(enumerate(base + [base[0]] * 50 + odd)) + [(None, base[1])]
    got = whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()
    kept = [(i, np.floor(64 * np.array(v)).astype(int) + 1_000_000) for i, v in rows if v in base]
    distinct = np.unique([x for _, x in kept], axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    matrix = centred.T @ centred / n
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 16 * len(kept) and {r["n"] for r in got} == {n}
    by_row = defaultdict(dict)
    for r in got:
        by_row[r["vec_id"]][r["component"]] = r
    signs = None
    for i, x in kept:
        white = (x - sums / n) @ vectors[:, :16] / np.sqrt(values[:16])
        mine = np.array([by_row[i][c]["whitened"] for c in range(1, 17)])
        signs = np.sign(white * mine) if signs is None else signs
        assert np.allclose(white * signs, mine, atol=1e-8)
        assert by_row[i][1]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
    assert np.allclose([by_row[0][c]["explained"] for c in range(1, 17)], values[:16] / np.trace(matrix))
    assert got[0]["identity_error"] < 1e-8


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten_embeddings(same).collect() == [] and whiten_embeddings(same.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r["component"] for r in whiten_embeddings(line).collect()} == {1}
