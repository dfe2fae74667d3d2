"""Falls in marks, missed complaints and pages to fetch again, against plain loops; all reviews are made up for the tests."""

import math
import random
from collections import defaultdict

import pytest

from shoplens.operators.complaints import missed_complaints, rating_breaks
from shoplens.operators.crawl import recrawl_list
from shoplens.operators.reviews import ASPECTS

FLAGS = ", ".join(f"aspect_{a} boolean" for a in ASPECTS)


@pytest.fixture(scope="module")
def dated():
    rng = random.Random(5)
    rows = []
    for i in range(600):
        flags = [rng.random() < 0.2 for _ in ASPECTS]
        month = rng.choice([None, *(f"2024-{m:02d}" for m in range(1, 8))])
        rows.append(("f", i, rng.randint(1, 60), rng.choice([1, 2, 4, 5, 5]), *flags, month))
    return rows


def expected_breaks(rows):
    by_product = defaultdict(list)
    for _, _, product, mark, *flags, month in rows:
        if month:
            by_product[product].append((month, mark, flags))
    found = []
    for product, own in by_product.items():
        cuts = []
        for month in sorted({m for m, _, _ in own})[1:]:
            before, after = [r for r in own if r[0] < month], [r for r in own if r[0] >= month]
            means = [sum(r[1] for r in part) / len(part) for part in (before, after)]
            if means[0] > means[1]:
                share = [[sum(r[1] <= 2 and r[2][i] for r in part) / len(part) for i in range(len(ASPECTS))] for part in (before, after)]
                rises = [round(b - a, 6) for a, b in zip(*share)]
                complaint = ASPECTS[rises.index(max(rises))] if max(rises) > 0 else "—"
                strength = (means[0] - means[1]) ** 2 * len(before) * len(after) / len(own)
                cuts.append((-round(strength, 6), month, len(before), len(after), complaint))
        if cuts:
            best = min(cuts)
            found.append((best[0], product, *best[1:]))
    return [(product, *rest, i) for i, (_, product, *rest) in enumerate(sorted(found), 1)]


def test_rating_breaks_equal_a_plain_search(spark, dated):
    reviews = spark.createDataFrame([r[:-1] for r in dated], f"file string, line_no long, nmId long, mark int, {FLAGS}")
    months = spark.createDataFrame([(r[0], r[1], r[-1]) for r in dated + dated[:50]], "file string, line_no long, month string")
    got = rating_breaks(reviews, months).orderBy("priority").collect()
    want = expected_breaks(dated)
    assert len(want) > 20
    assert [(r.nmId, r.since, r.n_before, r.n_after, r.complaint, r.priority) for r in got] == want


def test_missed_complaints_equal_a_plain_count(spark):
    rng = random.Random(8)
    forms = {"сломался": "сломаться", "сломалась": "сломаться"}
    words = ["чехол", "сломался", "сломалась", "быстро", "пахнет", "не", "люблю", "ok"]
    rows = [("f", i, rng.choice("ab"), rng.choice([1, 2, 3, 5]), " ".join(rng.choices(words, k=rng.randint(1, 7))), rng.random() < 0.2)
            for i in range(300)]
    rows += [("f", 300, "praise only", 5, "чехол", False), ("f", 301, "a", 1, "123", False)]
    reviews = spark.createDataFrame([(*r[:5], r[5], *[False] * 4) for r in rows],
                                    f"file string, line_no long, category string, mark int, text_norm string, {FLAGS}")
    got = {(r.category, r["rank"]): (r.term, r.n_missed, r.n_praise, r.score) for r in missed_complaints(
        reviews, spark.createDataFrame(list(forms.items()), "form string, lemma string"), top=10).collect()}

    want = {}
    for category in "ab":
        held, sizes = defaultdict(lambda: [0, 0]), [0, 0]
        for _, _, own, mark, text, known in rows:
            if own == category and (mark == 5 or mark <= 2 and not known):
                lemmas = [forms.get(w, w) for w in text.split() if not w.isdigit()]
                group = int(mark == 5)
                sizes[group] += 1
                for term in {tuple(lemmas[i : i + n]) for n in (1, 2, 3) for i in range(len(lemmas) - n + 1)}:
                    held[term][group] += 1
        scored = []
        for term, (a, b) in held.items():
            longer = any(n == [a, b] and len(t) > len(term) and f" {' '.join(term)} " in f" {' '.join(t)} " for t, n in held.items())
            if a * sizes[1] > b * sizes[0] and not longer:
                total, n = sum(sizes), a + b
                cells = [(a, n * sizes[0]), (b, n * sizes[1]), (sizes[0] - a, (total - n) * sizes[0]), (sizes[1] - b, (total - n) * sizes[1])]
                score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
                scored.append((-round(score, 6), " ".join(term), a, b))
        want |= {(category, i): (term, a, b, pytest.approx(-s, abs=2e-6)) for i, (s, term, a, b) in enumerate(sorted(scored)[:10], 1)}
    assert got == want


def test_pages_to_fetch_again(spark):
    landed = [("a", "q1", 1, True), ("a", "q1", 2, False), ("a", "q1", 2, True), ("a", "q1", 4, False),
              ("a", "q2", 1, False), ("a", "q2", 3, True), ("a", "q3", 40, True), ("full", "q4", 1, False)]
    index = spark.createDataFrame(landed, "category string, query_tag string, page int, readable boolean")
    cutoff = spark.createDataFrame([("a", "q1", 2, "end"), ("a", "q2", 3, "stale"), ("a", "q3", 40, "cap"), ("full", "q4", None, "end")],
                                   "category string, query_tag string, last_page int, reason string")
    status = spark.createDataFrame([("a", "exhausted"), ("full", "target")], "category string, reason string")
    got = {tuple(r) for r in recrawl_list(index, cutoff, status).collect()}
    want = {("a", "q1", 3, "missing"), ("a", "q1", 4, "unreadable"), ("a", "q1", 5, "next"), ("a", "q2", 1, "unreadable"), ("a", "q2", 2, "missing")}
    assert got == want | {("a", "q3", page, "missing") for page in range(1, 40)}


def test_selection_of_mark_models_tests_only_the_winner(spark, data_root, tmp_path):
    from shoplens.plans import text_jobs

    before = spark.conf.get("shoplens.output.dir")
    spark.conf.set("shoplens.output.dir", str(tmp_path))
    try:
        rows = text_jobs.mark_model_selection(spark, f"{data_root}/sf0.001").collect()
        log, = tmp_path.rglob("run_log")
        logged = {r.run: r.metrics for r in spark.read.parquet(str(log)).collect()}
    finally:
        spark.conf.set("shoplens.output.dir", before)
    best, = [r for r in rows if r.selected]
    assert len(rows) == 5 and best.val_macro_f1 == max(r.val_macro_f1 for r in rows)
    assert [r for r in rows if r.test_macro_f1 is not None] == [best]
    assert logged == {r.run: {"val_macro_f1": r.val_macro_f1} for r in rows} | {"final_test": {"test_macro_f1": best.test_macro_f1}}
