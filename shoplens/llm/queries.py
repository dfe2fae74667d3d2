"""The corpus operators over a data folder's tables, each with the parameters it runs with in production."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_shards import shard_by_bytes
from .decontamination import find_leaks
from .language_id import fit_language_model, held_out, predict_language
from .line_runs import remove_repeated_runs
from .ngram_join import similar_documents
from .packing import pack_documents
from .pseudonyms import pseudonymise
from .quality_rules import score_quality
from .repeated_spans import remove_repeated_spans
from .source_mix import plan_mix
from .token_alignment import align_tokenizers
from .token_counts import count_tokens
from .whitening import whiten_embeddings

SHARDS = 40
#: Setting that holds the secret key of the pseudonyms. Without it every call draws a new key: equal values are then linked
#: within the result, but not with other results.
KEY_SETTING = "shoplens.pseudonym.key"


def pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its personal values replaced by pseudonyms."""
    key = (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)).encode()[:64]
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise(docs.select("doc_id", "text"), key)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 200-byte strings that also occur elsewhere."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs).drop("kept")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    scored = score_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return scored.select("doc_id", "quality.*")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into 40 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    out = shard_by_bytes(docs, SHARDS, carry=["doc_id", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)


def line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier one has."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and words of each document."""
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs.select("doc_id", "text"), with_groups=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    planned = plan_mix(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                          (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 16 leading components, each scaled to variance one."""
    return whiten_embeddings(read_table(spark, data_dir, "embeddings"))
