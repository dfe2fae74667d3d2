"""Subword encoding and sequence scoring against plain loops; the small texts are made up for the tests."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from shoplens.operators.sequence_models import ConvolutionClassifier, hidden_complaints, read_tensors, score_sequences
from shoplens.operators.subwords import SubwordEncoder, subword_encode
from shoplens.plans import text_jobs
from shoplens.plans.stages import stages_for


def plain_encoding(text, pieces, max_len):
    """Longest match by trying every length of every word."""
    tokens = []
    for word in re.findall(r"[^\W_]+|\S", text):
        own, at = [], 0
        while at < len(word):
            for end in range(len(word), at, -1):
                piece = ("##" if at else "") + word[at:end]
                if piece in pieces:
                    own.append(pieces[piece])
                    at = end
                    break
            else:
                own = [pieces["[UNK]"]]
                break
        tokens += own
    ids = [pieces["[CLS]"], *tokens[: max_len - 2], pieces["[SEP]"]]
    return ids + [pieces["[PAD]"]] * (max_len - len(ids)), len(tokens) + 2


def plain_mark(ids, t):
    """One filter at a time, one position at a time."""
    values = []
    for i, width in enumerate((3, 4, 5)):
        zeros = [np.zeros(16)] * (width // 2)
        x = zeros + [t["emb.weight"][token] for token in ids] + zeros
        for kernel, bias in zip(t[f"convs.{i}.weight"], t[f"convs.{i}.bias"]):
            values.append(max(0.0, *(sum(kernel[:, j] @ x[p + j] for j in range(width)) + bias for p in range(len(x) - width + 1))))
    numbers = t["fc.weight"] @ np.array(values) + t["fc.bias"]
    return 1 + int(np.flatnonzero(numbers == numbers.max())[0])


def test_longest_pieces_win_and_a_word_with_a_gap_is_unknown():
    pieces = {p: i for i, p in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "a", "ab", "##b", "##bc", "##c", "##", "!", "#"])}
    names = {i: p for p, i in pieces.items()}
    encoder = SubwordEncoder(pieces)
    for word, want in {"abc": ["ab", "##c"], "abbc": ["ab", "##bc"], "abx": ["[UNK]"], "b": ["[UNK]"], "a": ["a"], "#": ["#"]}.items():
        assert [names[i] for i in encoder.segment(word)] == want
    assert [names[i] for i in encoder.text_ids("ab!! a_")] == ["[CLS]", "ab", "!", "!", "a", "[UNK]", "[SEP]"]


def test_encoding_and_marks_equal_plain_loops(spark, data_root):
    tables = stages_for(spark, os.path.join(data_root, "sf0.001"))
    vocabulary, model = tables.table("subword_vocab"), read_tensors(tables.table("sequence_model"))
    pieces = {r["token"]: r["id"] for r in vocabulary.collect()}
    texts = [None, "", "x" * 300, "не работает! " * 40, "5% (брак)"]
    reviews = tables.clean_reviews.select("text_norm").union(spark.createDataFrame([(t,) for t in texts], "text_norm string"))
    rows = score_sequences(subword_encode(reviews, vocabulary), ConvolutionClassifier(model)).collect()
    assert len(rows) == reviews.count()
    for r in rows:
        ids, length = plain_encoding(r["text_norm"] or "", pieces, 96)
        assert r["ids"] == ids and r["n_pieces"] == length and r["mask"] == [int(i < length) for i in range(96)]
    for r in rows[:60] + rows[-5:]:
        assert r["text_mark"] == plain_mark(r["ids"], model)


def test_hidden_complaints_of_each_product(spark):
    rows = [(1, 5, 1), (1, 4, 2), (1, 5, 5), (1, 1, 1), (2, 3, 1)]
    got = {r["nmId"]: tuple(r)[1:] for r in hidden_complaints(spark.createDataFrame(rows, "nmId long, mark int, text_mark int")).collect()}
    assert got == {1: (4, 3.75, 2.25, 2), 2: (1, 3.0, 1.0, 0)}


def test_jobs_cover_all_clean_reviews(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = stages_for(spark, folder).clean_reviews
    assert text_jobs.subword_encode(spark, folder).count() == text_jobs.score_sequences(spark, folder).count() == clean.count()
    assert text_jobs.hidden_complaints(spark, folder).agg(F.sum("n_reviews")).first()[0] == clean.count()
