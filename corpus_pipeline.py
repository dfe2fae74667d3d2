"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import written
from shoplens.llm.decontamination import find_leaks
from shoplens.llm.line_runs import remove_repeated_runs
from shoplens.llm.ngram_join import first_of_similar
from shoplens.llm.packing import pack_documents
from shoplens.llm.quality_rules import score_quality
from shoplens.sources.tables import read_table

#: Near duplicates share 80 % of their runs of five words.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them."""
    return score_quality(docs).filter("quality.kept").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated lines, and documents of which nothing else remains.

    `n_chars` follows the text where lines went.
    """
    cut = remove_repeated_runs(docs)
    changed = F.col("n_removed_lines") > 0
    return (cut.filter(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that links of similarity join, keep one row: one with the least id."""
    return first_of_similar(docs, size=SHINGLE_WORDS, percent=SIMILAR_PERCENT)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).filter(F.size("leaked_items") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences: one row for each piece, with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
