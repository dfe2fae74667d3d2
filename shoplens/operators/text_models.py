"""Review-mark classifiers and topic models on Spark.

Sparse term vectors are built JVM-side (``CountVectorizerModel`` over a
fitted, bounded vocabulary, then idf scaling and L2 normalisation), so no
Python touches a row on the classifier path.  NMF solves W batch by batch,
aggregates W'X and W'W per pass and broadcasts the small H.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import bounded_rows, spread
from .text_features import KEY, count_terms, fit_tfidf_vocabulary, review_terms, term_statistics, tfidf

MAX_VOCAB = 200_000

#: Models of separate groups that are fitted side by side.
FITS_AT_ONCE = 6

#: Train rows that fits running side by side may hold between them, as each keeps its own copy. The machines of one
#: classifier are counted apart from the other fits.
ROWS_AT_ONCE = 2_500_000

#: A gradient holds a number for every term and class, so that small blocks of rows cost more to add up than to read.
BLOCK_MB = 8.0


def tfidf_vectorizer(vocab: DataFrame, terms_col: str = "terms", out: str = "x") -> Pipeline:
    """JVM-side TF-IDF: term counts over the vocabulary, idf scaling, unit L2 norm."""
    rows = bounded_rows(vocab.select("index", "term", "idf").orderBy("index"), MAX_VOCAB, "tfidf vocabulary")
    terms = [r["term"] for r in rows]
    idf = DenseVector([r["idf"] for r in rows])
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=idf, inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
    return Pipeline(stages=[cv, scale, norm])


def review_vectors(reviews: DataFrame, weights: DataFrame, min_df: int = 3, max_features: int = 30_000,
                   split: str = "split", label: str = "mark"):
    """TF-IDF vectors ``x`` of all reviews with class weights, the vocabulary of the train rows and the fitted vectorizer."""
    terms = review_terms(reviews)
    train = reviews.filter(F.col(split) == "train")
    vocab = fit_tfidf_vocabulary(term_statistics(train, terms), train.count(), min_df, max_features).persist()
    data = spread(reviews).select(*KEY, split, F.col(label).alias("mark"), terms.alias("terms"))
    data = data.join(F.broadcast(weights.select(F.col(label).alias("mark"), F.col("weight"))), "mark", "left")
    data = data.withColumn("label", (F.col("mark") - 1).cast("double")).withColumn(
        "weight", F.coalesce("weight", F.lit(1.0)))
    vec = tfidf_vectorizer(vocab)
    vec_model = vec.fit(data.limit(0))
    x = vec_model.transform(data).select(*KEY, split, "mark", "label", "weight", "x")
    return x, vocab, vec_model


def logistic_regression(total_weight: float, C: float = 1.0, max_iter: int = 100) -> LogisticRegression:
    """Weighted multinomial logistic regression with L2 penalty C.

    scikit-learn's objective C * sum(w_i loss_i) + |b|^2 / 2 equals Spark's
    mean weighted loss plus regParam |b|^2 / 2 with regParam = 1 / (C sum w).
    """
    return LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", family="multinomial",
                              regParam=1.0 / (C * total_weight), elasticNetParam=0.0, standardization=False,
                              fitIntercept=True, maxIter=max_iter, tol=1e-6, maxBlockSizeInMB=BLOCK_MB)


def predicted_marks(model, x: DataFrame, split: str = "split") -> DataFrame:
    """The true and the predicted mark of every row of vectors."""
    return model.transform(x).select(*KEY, split, "mark", (F.col("prediction") + 1).cast("int").alias("pred"))


def fit_text_classifier(reviews: DataFrame, weights: DataFrame, min_df: int = 3, max_features: int = 30_000,
                        C: float = 1.0, split: str = "split", label: str = "mark", max_iter: int = 100,
                        keep: Callable[[DataFrame], DataFrame] = DataFrame.persist):
    """Logistic regression on TF-IDF, rows weighted by class weight.

    ``keep`` holds on to the vectors, so that texts are split once for both the fit and the scores.
    Returns (scored rows, vocabulary, fitted pipeline model).
    """
    x, vocab, vec_model = review_vectors(reviews, weights, min_df, max_features, split, label)
    x = keep(x)
    train = x.filter(F.col(split) == "train")
    model = logistic_regression(train.agg(F.sum("weight")).first()[0] or 1.0, C, max_iter).fit(train)
    return predicted_marks(model, x, split), vocab, (vec_model, model)


def fits_at_once(n_rows: int) -> int:
    """How many fits run side by side: several on few rows, which leave cores idle, and one on many."""
    return max(1, min(FITS_AT_ONCE, ROWS_AT_ONCE // max(n_rows, 1)))


def mark_models(total_weight: float, at_once: int = 1) -> dict:
    """The classifiers to choose from, by run name; ``at_once`` machines of one classifier are fitted side by side."""
    columns = dict(featuresCol="x", labelCol="label", weightCol="weight")
    machine = LinearSVC(featuresCol="x", maxIter=50, regParam=1.0 / total_weight, standardization=False,
                        maxBlockSizeInMB=BLOCK_MB)
    return {
        "tfidf_logreg": logistic_regression(total_weight),
        "tfidf_logreg_c0.1": logistic_regression(total_weight, C=0.1),
        "tfidf_naive_bayes": NaiveBayes(modelType="complement", **columns),
        "tfidf_linear_svm": OneVsRest(classifier=machine, parallelism=at_once, **columns),
    }


def fit_models(models: dict, train: DataFrame, at_once: int = 1) -> dict:
    """Every model fitted to the train rows, by name, ``at_once`` of them side by side."""
    with ThreadPool(at_once) as pool:
        return dict(zip(models, pool.map(lambda model: model.fit(train), models.values(), chunksize=1)))


def majority_baseline(reviews: DataFrame, split: str = "split", label: str = "mark") -> DataFrame:
    """Predict the most frequent train mark (ties to the smaller mark) for every review."""
    top = reviews.filter(F.col(split) == "train").groupBy(label).count().orderBy(F.desc("count"), label).first()
    return reviews.select(*KEY, split, F.col(label).alias("mark"), F.lit(int(top[0])).alias("pred"))


def lda_topics(neg: DataFrame, stop_words: DataFrame, k: int = 4, top: int = 8, passes: int = 20,
               by: str = "category", seed: int = 42) -> DataFrame:
    """Per group, LDA topics of term counts with each topic's top terms.

    Groups are few (product categories); each group's fit is a distributed
    MLlib job over that group's reviews, and the fits run side by side, so
    that a small group leaves no core idle.  Groups whose vocabulary is
    smaller than ``top`` terms give no rows.
    """
    counts = count_terms(neg, stop_words, by=by).persist()
    spark = neg.sparkSession

    def topics(g) -> list[tuple]:
        c = counts.filter(F.col(by) == g)
        terms = sorted(r[0] for r in bounded_rows(c.select("term").distinct(), MAX_VOCAB, "topic vocabulary"))
        if len(terms) < top:
            return []
        docs = c.groupBy(*KEY).agg(F.flatten(F.collect_list(F.array_repeat("term", F.col("n").cast("int")))).alias("terms"))
        cv = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features")
        vecs = cv.transform(docs).select("features").persist()
        lda = LDA(k=k, maxIter=passes, optimizer="online", subsamplingRate=1.0, seed=seed,
                  learningOffset=10.0, learningDecay=0.7, optimizeDocConcentration=False)
        found = lda.fit(vecs).describeTopics(top).collect()
        vecs.unpersist()
        return [(g, int(row["topic"]), rank, terms[i], float(w)) for row in found
                for rank, (i, w) in enumerate(zip(row["termIndices"], row["termWeights"]), start=1)]

    groups = [g for (g,) in counts.select(by).distinct().collect()]
    with ThreadPool(FITS_AT_ONCE) as pool:
        out = [row for rows in pool.map(topics, groups, chunksize=1) for row in rows]
    counts.unpersist()
    return spark.createDataFrame(out, f"{by} string, topic int, rank int, term string, weight double")


def _sparse_rows(weights: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per document: (file, line_no, idx array, val array)."""
    w = weights.join(F.broadcast(vocab.select("term", "index")), "term")
    return w.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_e")).select(
        *KEY, F.transform("_e", lambda e: e["index"]).alias("idx"), F.transform("_e", lambda e: e["weight"]).alias("val"))


def nmf(rows: DataFrame, n_terms: int, k: int = 5, max_passes: int = 100, tolerance: float = 1e-4, seed: int = 42,
        inner: int = 10) -> tuple[np.ndarray, float]:
    """Factorise X ~ W H (W, H >= 0) by multiplicative updates on the squared Frobenius error.

    rows: (file, line_no, idx, val) sparse document rows. In each pass a batch solves its rows of W against the
    broadcast H and adds up W'X, W'W and the error; only these sums, one row per term, reach the driver. The fit ends
    when a pass lowers the error by less than ``tolerance`` of it. Returns (H, squared error).
    """
    spark = rows.sparkSession
    H = np.random.default_rng(seed).random((k, n_terms)) + 0.1
    sums = [f"s{t}" for t in range(k)]
    err = np.inf
    for _ in range(max_passes):
        shared = spark.sparkContext.broadcast(H)

        def partial(batches, shared=shared):
            Hm = shared.value
            gram = Hm @ Hm.T
            wtx, wtw, e = np.zeros_like(Hm), np.zeros((k, k)), 0.0
            for pdf in batches:
                if not len(pdf):
                    continue
                sizes = pdf["idx"].str.len().to_numpy()
                idx, val = np.concatenate(pdf["idx"].to_numpy()), np.concatenate(pdf["val"].to_numpy())
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                xh = np.add.reduceat(Hm[:, idx] * val, starts, axis=1).T
                w = np.full((len(pdf), k), 1.0 / k)
                for _ in range(inner):
                    w *= xh / (w @ gram + 1e-10)
                spread = np.repeat(w, sizes, axis=0)
                for t in range(k):
                    wtx[t] += np.bincount(idx, spread[:, t] * val, minlength=n_terms)
                wtw += w.T @ w
                e += float(val @ val - 2 * (w * xh).sum() + ((w @ gram) * w).sum())
            table = np.hstack([wtx, wtw, np.full((k, 1), e)])
            yield pd.DataFrame({"place": np.arange(table.shape[1])} | dict(zip(sums, table)))

        parts = rows.select("idx", "val").mapInPandas(partial, "place long, " + ", ".join(f"{c} double" for c in sums))
        total = parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in sums]).orderBy("place").toPandas()[sums].to_numpy().T
        wtx, wtw, now = total[:, :n_terms], total[:, n_terms:-1], float(total[0, -1])
        shared.unpersist()
        done = err - now < tolerance * now
        err = now
        if done:
            break
        for _ in range(inner):
            H = H * wtx / (wtw @ H + 1e-10)
    return H, err


def nmf_topics(neg: DataFrame, stop_list: list[str], k: int = 5, top: int = 8, min_df: int = 5,
               max_features: int = 3000, seed: int = 42) -> tuple[DataFrame, dict]:
    """NMF topics of the negatives' TF-IDF with each topic's top terms, plus fit diagnostics."""
    weights, vocab = tfidf(neg, min_df, max_features, stop_list=stop_list, fit_on=None)
    rows = _sparse_rows(weights, vocab).persist()
    terms = [r["term"] for r in bounded_rows(vocab.select("index", "term").orderBy("index"), MAX_VOCAB, "nmf vocabulary")]
    H, err = nmf(rows, len(terms), k, seed=seed)
    _, err1 = nmf(rows, len(terms), 1, seed=seed)
    out = []
    for t in range(k):
        order = np.argsort(-H[t], kind="stable")[:top]
        out += [(t, r + 1, terms[i], float(H[t, i])) for r, i in enumerate(order)]
    spark = neg.sparkSession
    return spark.createDataFrame(out, "topic int, rank int, term string, weight double"), {"err": err, "err_k1": err1}
