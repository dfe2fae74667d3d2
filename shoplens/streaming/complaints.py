"""Monthly counts of complaints, kept up to date while dump files land.

The stream's state holds a digest of every matched line, so that a line dumped again counts once, and the counts of every
category and month, so that a review that lands months late corrects the month it was written in. A stopped job goes on
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.text import normalize_text
from ..operators.joins import join_small
from ..operators.reviews import ASPECTS, NEGATIVE_MAX_MARK, catalog_categories, with_aspects
from ..sources.dump import parse_lines, review_fields
from .ingest import LINE_SCHEMA, finished_versions, landed_stream

COUNTS = "category string, month string, n_reviews long, n_negative long, " + ", ".join(f"n_{a} long" for a in ASPECTS)


def dated_complaints(lines: DataFrame, catalog: DataFrame, lexicon: DataFrame, forms: DataFrame) -> DataFrame:
    """The usable reviews of catalog products among dump lines, each line once, with the month written and aspects."""
    parsed = parse_lines(lines.withColumn("digest", F.unhex(F.sha2("line", 256))), keep=["digest"])
    month = utc_month(F.try_variant_get("v", "$.createdDate", "string"))
    rows = review_fields(parsed.withColumn("month", month), keep=["digest", "month"]).filter(
        F.col("nmId").isNotNull() & F.col("mark").isNotNull() & (F.col("text") != ""))
    matched = join_small(rows, catalog_categories(catalog), "nmId").dropDuplicates(["digest"])
    return with_aspects(matched.withColumn("text_norm", normalize_text("text")), lexicon, forms)


def monthly_counts(complaints: DataFrame) -> DataFrame:
    """Reviews, negative reviews and negative reviews by aspect, per category and month."""
    negative = F.col("mark") <= NEGATIVE_MAX_MARK
    return complaints.groupBy("category", "month").agg(
        F.count("*").alias("n_reviews"), F.count_if(negative).alias("n_negative"),
        *[F.count_if(negative & F.col(f"aspect_{a}")).alias(f"n_{a}") for a in ASPECTS])


def update_complaints_by_month(spark: SparkSession, landed_dir: str, catalog: DataFrame, lexicon: DataFrame, forms: DataFrame,
                               out_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Bring the counts up to date with all files landed so far.

    Each batch writes the counts, one row for each category and month, to a folder named after it; a replayed batch
    replaces its own. With very many matched lines, let the session keep the state on disk: set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider before the first run.
    """
    lines = landed_stream(spark, LINE_SCHEMA, landed_dir, files_per_batch)

    def write_counts(counts: DataFrame, batch_id: int) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/v={batch_id}")

    q = (monthly_counts(dated_complaints(lines, catalog, lexicon, forms)).writeStream.outputMode("complete")
         .foreachBatch(write_counts).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_complaints_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the newest finished batch; no rows before the first."""
    versions = finished_versions(spark, out_dir)
    if not versions:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(f"{out_dir}/v={versions[-1]}")
