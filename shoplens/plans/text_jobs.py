"""Text and evaluation jobs over a data folder: each takes (spark, data_dir)."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import complaints, metrics, profile, sequence_models, subwords, text_features, text_models
from .run_records import run_record, write_runs
from .stages import stages_for
from .storage import new_run_dir, stored

#: The fitted classifier of each version of the input tables.
_CLASSIFIER: dict = {}


def _classifier(spark: SparkSession, data_dir: str):
    st = stages_for(spark, data_dir)
    if st not in _CLASSIFIER:
        weights = profile.class_weights(st.split_reviews.filter("split = 'train'"))
        scored, vocab, model = text_models.fit_text_classifier(st.split_reviews, weights,
                                                               keep=lambda x: stored(x, "review_vectors"))
        _CLASSIFIER[st] = (scored.checkpoint(eager=True), vocab, model)
    return _CLASSIFIER[st]


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vocabulary of the training reviews with padding and unknown ids."""
    st = stages_for(spark, data_dir)
    return text_features.build_vocabulary(st.split_reviews.filter("split = 'train'"))


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review as 64 vocabulary ids, truncated and right-padded."""
    st = stages_for(spark, data_dir)
    vocab = text_features.build_vocabulary(st.split_reviews.filter("split = 'train'")).checkpoint(eager=True)
    return text_features.encode_sequences(st.split_reviews, vocab)


def subword_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review as 96 subword ids with their attention mask, and its length before cutting."""
    st = stages_for(spark, data_dir)
    return subwords.subword_encode(st.clean_reviews.select("file", "line_no", "text_norm"), st.table("subword_vocab")).drop("text_norm")


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mark that the supplied network reads from each clean review's words, beside the one given."""
    return stages_for(spark, data_dir).text_marks.select("file", "line_no", "mark", "text_mark")


def hidden_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how far reviews' words fall short of the marks given."""
    return sequence_models.hidden_complaints(stages_for(spark, data_dir).text_marks)


def count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term counts of negative reviews per category for topic models."""
    st = stages_for(spark, data_dir)
    neg = st.clean_reviews.filter(F.col("mark") <= 2)
    return text_features.count_terms(neg, st.stop_words)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of unigrams and bigrams fitted on the training split, for every review."""
    weights, _ = text_features.tfidf(stages_for(spark, data_dir).split_reviews)
    return weights


def fit_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mark of every review from weighted multinomial logistic regression."""
    return _classifier(spark, data_dir)[0]


def confusion_matrix(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    return metrics.confusion_matrix(_classifier(spark, data_dir)[0].filter(F.col("split") == split))


def classification_report(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    return metrics.classification_report(_classifier(spark, data_dir)[0].filter(F.col("split") == split))


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.macro_f1(_classifier(spark, data_dir)[0])


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, LDA topics of negative review terms with their top terms."""
    st = stages_for(spark, data_dir)
    return text_models.lda_topics(st.clean_reviews.filter(F.col("mark") <= 2), st.stop_words)


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """NMF topics of the negative reviews' TF-IDF with their top terms."""
    st = stages_for(spark, data_dir)
    stops = [r[0] for r in st.stop_words.select("word").collect()]
    topics, _ = text_models.nmf_topics(st.clean_reviews.filter(F.col("mark") <= 2), stops)
    return topics


def mark_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four classifiers of the mark, choose on validation macro-F1, test only the winner and log every run.

    The most frequent mark is compared as well. Returns one row per run; only the winner has a test value.
    """
    st = stages_for(spark, data_dir)
    weights = profile.class_weights(st.split_reviews.filter("split = 'train'"))
    vectors, _, _ = text_models.review_vectors(st.split_reviews, weights)
    x = stored(vectors, "review_vectors")
    train = x.filter("split = 'train'")
    scored = {"majority_baseline": text_models.majority_baseline(st.split_reviews)}
    total, n_rows = train.agg(F.sum("weight"), F.count("*")).first()
    at_once = text_models.fits_at_once(n_rows)
    for name, model in text_models.fit_models(text_models.mark_models(total or 1.0, at_once), train, at_once).items():
        scored[name] = text_models.predicted_marks(model, x)

    def macro_f1_of(name: str, split: str) -> float | None:
        row = metrics.macro_f1(scored[name].filter(F.col("split") == split)).first()
        return row["macro_f1"] if row else None

    val = {name: macro_f1_of(name, "val") for name in scored}
    best = max(val, key=lambda name: -1.0 if val[name] is None else val[name])
    test = macro_f1_of(best, "test")
    records = [run_record("review-mark", name, {} if f1 is None else {"val_macro_f1": f1}) for name, f1 in val.items()]
    records.append(run_record("review-mark", "final_test", {} if test is None else {"test_macro_f1": test}, {"arch": best}))
    write_runs(spark, records, new_run_dir(spark, "mark_model_selection"))
    return spark.createDataFrame([("review-mark", n, f1, test if n == best else None, n == best) for n, f1 in val.items()],
                                 "experiment string, run string, val_macro_f1 double, test_macro_f1 double, selected boolean")


def rating_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose marks fell, since when, and which complaint grew with it."""
    st = stages_for(spark, data_dir)
    return complaints.rating_breaks(st.clean_reviews, st.matched.select("file", "line_no", "month"))


def missed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of complaints that the aspect lexicon does not cover yet, per category."""
    st = stages_for(spark, data_dir)
    return complaints.missed_complaints(st.clean_reviews, st.forms)
