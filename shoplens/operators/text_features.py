"""Text features of clean reviews: vocabularies, id sequences, term counts, TF-IDF.

Fitted vocabularies are bounded by their size parameter, so they are the
only side ever broadcast; per-review work is partitioned by the review key
once, and the later grouped counts and per-review norms reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import cyrillic_terms, space_tokens, with_bigrams, word_runs
from .joins import spread

KEY = ["file", "line_no"]
PAD, UNK = 0, 1


def build_vocabulary(train: DataFrame, size: int = 30_000, col: str = "text_norm") -> DataFrame:
    """Ids 0 '<pad>' and 1 '<unk>', then the size - 2 most frequent tokens (ties by token)."""
    counts = train.select(F.explode(space_tokens(col)).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(max(size - 2, 0))
    # At most ``size`` rows: a bounded window.
    ranked = top.withColumn("id", (F.row_number().over(Window.orderBy(F.desc("n"), "token")) + 1).cast("int"))
    special = train.sparkSession.createDataFrame([(PAD, "<pad>", None), (UNK, "<unk>", None)],
                                                 "id int, token string, n bigint")
    return special.unionByName(ranked.select("id", "token", F.col("n").cast("bigint")))


def encode_sequences(df: DataFrame, vocab: DataFrame, max_len: int = 64, col: str = "text_norm",
                     keep: Sequence[str] = ("split",)) -> DataFrame:
    """Fixed-length id arrays: vocabulary ids (1 if unknown), truncated and right-padded with 0."""
    keep = [c for c in keep if c in df.columns]
    toks = df.select(*KEY, *keep, F.posexplode(F.slice(space_tokens(col), 1, max_len)).alias("pos", "token"))
    v = vocab.filter(F.col("id") > UNK).select("token", "id")
    ids = toks.join(F.broadcast(v), "token", "left").withColumn("id", F.coalesce("id", F.lit(UNK)))
    seq = ids.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_s"))
    seq = seq.select(*KEY, F.transform("_s", lambda x: x["id"]).alias("_ids"))
    out = df.select(*KEY, *keep).join(seq, KEY, "left").withColumn("_ids", F.coalesce("_ids", F.array().cast("array<int>")))
    padded = F.concat(F.col("_ids"), F.array_repeat(F.lit(PAD), F.lit(max_len) - F.size("_ids")))
    return out.select(*KEY, *keep, padded.cast("array<int>").alias("ids"))


def count_terms(neg: DataFrame, stop_words: DataFrame, min_df: int = 5, max_df: float = 0.5,
                by: str = "category", col: str = "text_norm") -> DataFrame:
    """Per group, counts of Cyrillic terms (3+ letters, stop words removed) kept by document frequency.

    A term is kept when it occurs in at least ``min_df`` of the group's
    reviews and in at most ``max_df`` of them.
    """
    docs = neg.groupBy(by).agg(F.count(F.lit(1)).alias("_docs"))
    t = neg.repartition(by, *KEY).select(by, *KEY, F.explode(cyrillic_terms(col, 3)).alias("term"))
    t = t.join(F.broadcast(stop_words.select(F.col("word").alias("term"))), "term", "left_anti")
    c = t.groupBy(by, *KEY, "term").agg(F.count(F.lit(1)).alias("n"))
    dfreq = c.groupBy(by, "term").agg(F.count(F.lit(1)).alias("_df")).join(docs, by)
    kept = dfreq.filter((F.col("_df") >= min_df) & (F.col("_df") <= F.lit(max_df) * F.col("_docs"))).select(by, "term")
    return c.join(kept, [by, "term"]).select(by, *KEY, "term", F.col("n").cast("bigint"))


def review_terms(df: DataFrame, col: str = "text_norm", stop_words: DataFrame | None = None,
                 stop_list: Sequence[str] | None = None) -> "F.Column":
    """Unigrams and adjacent bigrams of 2+ character word runs (stop words dropped first)."""
    toks = word_runs(col, 2)
    if stop_list:
        stops = F.array(*[F.lit(w) for w in stop_list])
        toks = F.filter(toks, lambda t: ~F.array_contains(stops, t))
    return with_bigrams(toks)


def term_statistics(df: DataFrame, terms) -> DataFrame:
    """(term, df, total): how many rows hold a term, and how often it stands in all of them.

    A row's terms are sorted, so that its first of each kind is known where it lies; only sums per term are shuffled.
    """
    def marked(t):
        return F.transform(t, lambda x, i: F.struct(x.alias("term"), (~x.eqNullSafe(F.get(t, i - 1))).alias("first")))

    each = spread(df).select(F.explode(F.transform(F.array(F.sort_array(terms)), marked)[0]).alias("e"))
    return each.groupBy("e.term").agg(F.count_if("e.first").alias("df"), F.count(F.lit(1)).alias("total"))


def fit_tfidf_vocabulary(stats: DataFrame, n_docs: int, min_df: int, max_features: int | None) -> DataFrame:
    """Vocabulary with idf: df >= min_df, then the max_features largest total counts (ties by term)."""
    stats = stats.filter(F.col("df") >= min_df)
    if max_features is not None:
        stats = stats.orderBy(F.desc("total"), "term").limit(max_features)
    idf = F.log((1.0 + F.lit(float(n_docs))) / (1.0 + F.col("df"))) + 1.0
    ranked = stats.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    return ranked.select("term", "index", "df", "total", idf.alias("idf"))


def tfidf_weights(df: DataFrame, terms, vocab: DataFrame, keep: Sequence[str] = ("split",)) -> DataFrame:
    """weight = count * idf per (review, vocabulary term), scaled to unit L2 norm per review.

    Reviews are partitioned by key once; terms outside the vocabulary are dropped before any are counted.
    """
    keep = [c for c in keep if c in df.columns]
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    each = df.repartition(int(parts), *KEY).select(*KEY, *keep, F.explode(terms).alias("term"))
    known = each.join(F.broadcast(vocab.select("term", "idf")), "term")
    w = known.groupBy(*KEY, *keep, "term", "idf").agg(F.count(F.lit(1)).alias("n")).withColumn("_w", F.col("n") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*KEY)))
    return w.select(*KEY, *keep, "term", (F.col("_w") / norm).alias("weight"))


def tfidf(df: DataFrame, min_df: int = 3, max_features: int | None = 30_000, split: str = "split",
          stop_list: Sequence[str] | None = None, fit_on: str | None = "train") -> tuple[DataFrame, DataFrame]:
    """TF-IDF of every review with a vocabulary fitted on the ``fit_on`` split (all rows if None).

    Returns (weights long table, vocabulary with idf).
    """
    terms = review_terms(df, stop_list=stop_list)
    fit = df.filter(F.col(split) == fit_on) if fit_on else df
    vocab = fit_tfidf_vocabulary(term_statistics(fit, terms), fit.count(), min_df, max_features).persist()
    return tfidf_weights(df, terms, vocab, keep=[split]), vocab
