"""Classifiers and topics of small review tables; all texts are made up for the tests."""

from threading import Barrier

from shoplens.operators import text_models

REVIEW = "file string, line_no long, split string, mark int, category string, text_norm string"


def test_classifier_learns_and_scores_from_the_kept_vectors(spark):
    words = {1: "брак порвался сразу", 5: "отлично спасибо большое"}
    rows = [("f", i, "test" if i % 5 == 0 else "train", mark, "a", words[mark]) for i in range(40) for mark in [5 if i % 2 else 1]]
    weights = spark.createDataFrame([(1, 1.0), (5, 1.0)], "mark int, weight double")
    kept = []

    def keep(vectors):
        kept.append(vectors.columns)
        return vectors.persist()

    scored = text_models.fit_text_classifier(spark.createDataFrame(rows, REVIEW), weights, keep=keep)[0]
    assert kept == [["file", "line_no", "split", "mark", "label", "weight", "x"]]
    assert {(r.line_no, r.mark, r.pred) for r in scored.collect()} == {(r[1], r[3], r[3]) for r in rows}


def test_classifiers_are_fitted_side_by_side_on_few_rows(spark):
    together = Barrier(2, timeout=60)

    class Meeting:
        def fit(self, rows):
            together.wait()
            return rows.count()

    few = text_models.fits_at_once(1000)
    assert text_models.fit_models({"a": Meeting(), "b": Meeting()}, spark.range(3), few) == {"a": 3, "b": 3}
    assert text_models.mark_models(1.0, few)["tfidf_linear_svm"].getParallelism() == few
    assert text_models.fits_at_once(100_000_000) == 1 and text_models.fits_at_once(0) > 1


def test_topics_of_groups_are_fitted_side_by_side(spark, monkeypatch):
    together = Barrier(2, timeout=60)

    class Meeting(text_models.LDA):
        def fit(self, rows):
            together.wait()
            return super().fit(rows)

    monkeypatch.setattr(text_models, "LDA", Meeting)
    texts = ["мятая коробка доставка долго", "тонкая ткань рвется нитки", "малый размер жмет узкий"]
    rows = [("f", 100 * g + i, "train", 1, group, texts[i % 3]) for g, group in enumerate("ab") for i in range(30)]
    stops = spark.createDataFrame([("это",)], "word string")
    got = text_models.lda_topics(spark.createDataFrame(rows, REVIEW), stops, passes=2).collect()
    assert {(r.category, r.topic, r.rank) for r in got} == {(g, t, n) for g in "ab" for t in range(4) for n in range(1, 9)}
    assert {r.term for r in got} <= set(" ".join(texts).split())
