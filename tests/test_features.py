"""Features, profiles, sinks and the leaderboard against plain computation; all rows are made up for the tests."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.functions.marks import resolve_mark
from shoplens.operators.features import standardize, target_encode
from shoplens.operators.profile import correlation_matrix, histogram, text_length_quantiles
from shoplens.operators.runs import leaderboard, model_comparison
from shoplens.operators.text_features import build_vocabulary, count_terms, encode_sequences, term_statistics, tfidf
from shoplens.sources.pages import flatten_products, parse_pages


def test_target_encoding_leaves_out_the_own_fold(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "d"]) if i else "only once", float(rng.randint(2, 10)) / 2, rng.choice(["train", "train", "test"]) if i else "train")
            for i in range(200)]
    got = target_encode(spark.createDataFrame(rows, "nmId long, brand string, rating double, split string")).collect()
    assert Counter(r.fold for r in got if r.split == "train").keys() == set(range(5))
    for row in got:
        fit = [r for r in got if r.split == "train" and (row.split != "train" or r.fold != row.fold)]
        every, own = [r.rating for r in fit], [r.rating for r in fit if r.brand == row.brand]
        want = statistics.fmean(every)
        if own:
            v, spread = statistics.pvariance(every), statistics.pvariance(own)
            share = len(own) * v / (len(own) * v + spread)
            want = share * statistics.fmean(own) + (1 - share) * want
        assert row.brand_enc == pytest.approx(want, abs=1e-9)


def test_standard_scores_come_from_train_rows(spark):
    rows = [(math.e - 1, 2, "train"), (math.e**3 - 1, 2, "train"), (0.0, 5, "test")]
    got = standardize(spark.createDataFrame(rows, "price double, n_photos int, split string"), ["price", "n_photos"]).collect()
    assert [r.z_price for r in got] == pytest.approx([-1, 1, -2]) and [r.z_n_photos for r in got] == [0, 0, 3]


def test_tfidf_equals_a_plain_computation(spark):
    rng = random.Random(2)
    docs = [("f", i, "test" if i % 5 == 0 else "train", " ".join(rng.choices(["да", "нет", "очень", "хорошо", "я", "брак"], k=rng.randint(0, 8)))) for i in range(60)]
    got = {(r.line_no, r.term): r.weight for r in tfidf(spark.createDataFrame(
        docs, "file string, line_no long, split string, text_norm string"), max_features=12)[0].collect()}

    def terms(text):
        words = [w for w in text.split() if len(w) > 1]
        return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])

    train = [terms(d[3]) for d in docs if d[2] == "train"]
    held, total = Counter(t for d in train for t in d), sum(train, Counter())
    vocab = sorted((t for t in total if held[t] >= 3), key=lambda t: (-total[t], t))[:12]
    want = {}
    for _, i, _, text in docs:
        own = {t: n * (math.log((1 + len(train)) / (1 + held[t])) + 1) for t, n in terms(text).items() if t in vocab}
        norm = math.sqrt(sum(w * w for w in own.values()))
        want |= {(i, t): w / norm for t, w in own.items()}
    assert got == pytest.approx(want)


def test_term_statistics_count_rows_and_occurrences(spark):
    docs = spark.createDataFrame([(["б", "а", "б"],), (["б"],), ([],), (None,)], "terms array<string>")
    assert {tuple(r) for r in term_statistics(docs, F.col("terms")).collect()} == {("а", 1, 1), ("б", 2, 3)}


def test_sequences_are_cut_and_padded(spark):
    docs = spark.createDataFrame([("f", 0, "b a a a"), ("f", 1, "c b"), ("f", 2, "")], "file string, line_no long, text_norm string")
    vocab = build_vocabulary(docs, size=4)
    assert {r.token: (r.id, r.n) for r in vocab.collect()} == {"<pad>": (0, None), "<unk>": (1, None), "a": (2, 3), "b": (3, 2)}
    got = {r.line_no: r.ids for r in encode_sequences(docs, vocab, max_len=3).collect()}
    assert got == {0: [3, 2, 2], 1: [1, 3, 0], 2: [0, 0, 0]}


def test_term_counts_keep_terms_of_middle_frequency(spark):
    texts = ["брак брак шов", "брак нитки", "шов все", "все нитки ок", "шов все"]
    docs = spark.createDataFrame([("f", i, "a", t) for i, t in enumerate(texts)], "file string, line_no long, category string, text_norm string")
    got = {(r.line_no, r.term): r.n for r in count_terms(docs, spark.createDataFrame([("все",)], "word string"), min_df=2).collect()}
    assert got == {(0, "брак"): 2, (1, "брак"): 1, (1, "нитки"): 1, (3, "нитки"): 1}


def test_histogram_and_correlations(spark):
    df = spark.createDataFrame([("a", x, 7.0 - 2 * x, 1.0) for x in (0.0, 0.5, 1.0, 2.0, 2.5)], "g string, x double, y double, z double")
    assert [(r.lo, r.hi, r.n) for r in histogram(df, F.col("x"), [0, 1, 1.5, 2]).orderBy("bin").collect()] == [(0, 1, 2), (1, 1.5, 1), (1.5, 2, 1)]
    got = {(r.x, r.y): r.r for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got["x", "y"] == pytest.approx(-1) and got["x", "x"] == 1 and got["x", "z"] is None and len(got) == 9


def test_length_quantiles_are_interpolated(spark):
    got = text_length_quantiles(spark.range(0, 101).select((F.col("id") * 3).alias("n_words"))).first()
    assert tuple(got) == (150, 285, 297)


def test_leaderboard_ranks_full_values(spark):
    columns = "experiment string, run string, val_rmse double, best_val_rmse double, test_rmse double, val_macro_f1 double, best_val_macro_f1 double, test_macro_f1 double"
    rows = [("rating-tabular", "mlp_a", 0.9, 0.50004, 0.6, None, None, None), ("rating-tabular", "ridge", 0.50001, None, 0.7, None, None, None),
            ("rating-tabular", "mlp_b", None, None, None, None, None, None), ("rating-tabular", "dataset", 0.1, None, None, None, None, None),
            ("review-mark", "cnn", None, None, None, 0.4, 0.6, None), ("review-mark", "logreg", None, None, None, 0.5, None, 0.55)]
    latest = spark.createDataFrame(rows, columns)
    board = leaderboard(latest)
    assert {(r.run, r.value, r["rank"]) for r in board.collect()} == {
        ("ridge", 0.5, 1), ("mlp_a", 0.5, 2), ("mlp_b", None, 3), ("cnn", 0.6, 1), ("logreg", 0.5, 2)}
    assert {(r.family, r.run, r.test_value) for r in model_comparison(board, latest).collect()} == {
        ("ridge", "ridge", 0.7), ("mlp", "mlp_a", 0.6), ("cnn", "cnn", None), ("logreg", "logreg", 0.55)}


def test_products_get_defaults(spark):
    body = '[{"id": 5, "name": "Mug", "colors": [{"name": "red"}, {"name": ""}, {"name": "blue"}], "feedbacks": 3}, {"id": 6}]'
    pages = spark.createDataFrame([("p", "mugs", "q", 1, 1, body), ("broken", "mugs", "q", 1, 2, body[:40])],
                                  "path string, category string, query_tag string, query_ord int, page int, body string")
    full, bare = flatten_products(parse_pages(pages)).orderBy("pos").collect()
    assert (full.nmId, full.name, full.category, full.n_reviews) == (5, "Mug", "mugs", 3)
    assert (bare.nmId, bare.name, bare.n_reviews, bare.n_photos, bare.n_colors) == (6, None, 0, 0, 0)


def test_marks_wrapped_in_any_white_space(spark):
    lines = ['{"mark": "\\u00a04\\u00a0"}', '{"mark": "\\u00a04.0"}', '{"mark": "\\u00a09", "rating": 2}', '{"mark": "\\u00a0"}']
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", F.parse_json("line").alias("v"))
    assert [r[0] for r in df.orderBy("i").select(resolve_mark("v")).collect()] == [4, None, 2, None]
