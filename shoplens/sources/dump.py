"""The raw review dump: one JSON object per line.

Lines arrive as the ``review_lines`` table (file, line_no, landed_at, line)
or as zstd-compressed JSON-lines files, which Spark's text reader decodes
natively.  Each line is parsed once, into a VARIANT, so that a mark written as
4, 4.7, "4" or "4.0" keeps its JSON type; malformed lines are skipped, never
fatal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.marks import json_integer, resolve_mark
from ..functions.once import with_once
from ..functions.text import strip_unicode
from ..operators.joins import join_small
from .paths import path_below


def read_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """Scan the JSON-lines files at any depth under ``root``, compressed (``*.zst``) or plain.

    ``file`` is the path below ``root`` and line_no the 0-based line number within the file, empty lines counted. The
    lines themselves are not moved to number them: a first scan counts the lines of each piece of a file that one task
    reads, and the row ids of that task, which follow line order, are shifted by what lies before the piece.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .text(root)
        .select(F.col("value").alias("line"), path_below(spark, root, F.col("_metadata.file_path")).alias("file"),
                F.col("_metadata.file_modification_time").alias("landed_at"),
                F.col("_metadata.file_block_start").alias("_start"))
    )
    numbered = raw.withColumn("_id", F.monotonically_increasing_id())
    pieces = numbered.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("file", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return join_small(numbered, shifts, ["file", "_start"]).select(
        "line", "file", "landed_at", (F.col("_id") + F.col("_shift")).cast("bigint").alias("line_no"))


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line; keep only lines that are one JSON object.

    Adds ``v`` (VARIANT), ``nmId`` (only when a JSON integer) and ``mark`` to
    the line's position and the columns ``keep``.
    The parser stops at the end of the first value, so each line is parsed as
    the first element of an array that ends with the line's hash: text after
    the object breaks the array.  Of a repeated key the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.xxhash64("line")
    wrapped = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(","), end.cast("string"), F.lit("]")))
    parsed = with_once(lines.select("file", "line_no", "line", *keep).filter(F.col("line").rlike("^\\s*\\{")), "w", wrapped)
    # Compared as text, since it is slow to cast a variant to a number.
    parsed = parsed.filter(F.to_json(F.try_variant_get("w", "$[1]", "variant")) == end.cast("string"))
    parsed = with_once(parsed, "v", F.try_variant_get("w", "$[0]", "variant"))
    return with_once(parsed, "nmId", json_integer("v", "nmId")).select(
        "file", "line_no", *keep, "v", "nmId", resolve_mark("v").alias("mark"))


def review_fields(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project review columns: stripped text, colour and seller answer as given, and the columns ``keep``."""
    return parsed.select(
        "file", "line_no", *keep, "nmId", "mark",
        F.try_variant_get("v", "$.color", "string").alias("color"),
        strip_unicode(F.try_variant_get("v", "$.text", "string")).alias("text"),
        F.try_variant_get("v", "$.answer", "string").alias("answer"),
    )
