"""Delete later copies of runs of lines that repeat within or across documents.

Each document is a sequence of line ids. Prefix doubling names the 2**k lines from every place with the names of two
halves. As in a suffix array with its longest common prefixes, two overlapping names identify a run of any length.
Suffixes are compared only to the depth at which a run holds `min_words` words: places with one name form an interval
whose common prefix is that long. Neighbouring runs that repeat join to the whole repeated passage. Of each run, the
place that comes first by document id and line keeps its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import ROW_KEY, row_key, without
from .quality_rules import SPACES, let, words_of

MIN_WORDS = 30


def shortest_runs(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """The shortest runs of `min_words` words: row key, id, first line, line after the last, name.

    Runs start at every line with words and end at every such line, so together they cover whole passages. Lines
    without words are no part of the sequence.
    """
    lines = (docs.select(row_key(id_col, text_col).alias(ROW_KEY), F.col(id_col).alias("id"),
                         F.posexplode(F.split(text_col, "\n")).alias("line", "content"))
             .select(ROW_KEY, "id", "line", F.xxhash64("content").alias("n0"),
                     F.size(words_of(F.col("content"))).alias("words"))
             .filter("words > 0").dropDuplicates([ROW_KEY, "line"]))
    own = Window.partitionBy(ROW_KEY).orderBy("line")
    levels = range(min_words.bit_length())
    for k in levels[1:]:
        lines = lines.withColumn(f"n{k}", F.xxhash64(f"n{k - 1}", F.lead(f"n{k - 1}", 2 ** (k - 1)).over(own)))
    lines = lines.withColumns({"after": F.sum("words").over(own)} | {
        f"e{k}": F.lag(f"n{k}", 2**k - 1).over(own) for k in levels})
    lines = lines.withColumn("before", F.col("after") - F.col("words"))

    def name(n: Column, first: dict[int, Column], last: dict[int, Column]) -> Column:
        """Name of a run of n lines from its first and its last 2**k lines, for the largest k that fits."""
        return F.coalesce(*[F.when(n >= 2**k, F.xxhash64(n, first[k], last[k])) for k in reversed(levels)])

    ahead = Window.partitionBy(ROW_KEY).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(ROW_KEY).orderBy("after").rangeBetween(1 - min_words, 0)
    n, m = F.count("*").over(ahead), F.count("*").over(behind)
    starts = F.struct(F.col("line").alias("first"), (F.last("line").over(ahead) + 1).alias("end"),
                      (F.last("after").over(ahead) - F.col("before")).alias("held"),
                      name(n, {k: F.col(f"n{k}") for k in levels}, {k: F.last(f"e{k}").over(ahead) for k in levels}).alias("name"))
    ends = F.struct(F.first("line").over(behind).alias("first"), (F.col("line") + 1).alias("end"),
                    (F.col("after") - F.first("before").over(behind)).alias("held"),
                    name(m, {k: F.first(f"n{k}").over(behind) for k in levels}, {k: F.col(f"e{k}") for k in levels}).alias("name"))
    return (lines.select(ROW_KEY, "id", starts.alias("s"), ends.alias("e"))
            .select(ROW_KEY, "id", F.explode(F.when(F.col("s") == F.col("e"), F.array("s")).otherwise(F.array("s", "e"))).alias("r"))
            .select(ROW_KEY, "id", "r.*").filter(F.col("held") >= min_words).drop("held"))


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = MIN_WORDS) -> DataFrame:
    """Delete lines that belong to a later copy of a run of lines with `min_words` words or more.

    `n_removed_lines` is added and the text column holds the remaining lines; it is empty where all went. Copies that
    overlap the first place stay. Null and empty texts stay as they are. Rows that share id and text count as one
    document and are cut alike; rows with null ids come first in the order. Other columns pass through;
    one that is named `n_removed_lines` already is replaced.
    """
    runs = shortest_runs(docs, id_col, text_col, min_words)
    place = F.struct("id", ROW_KEY, "first", "end")
    repeated = (runs.groupBy("name").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                .filter(F.col("kept") != F.col("last")).drop("last"))
    later = reduce(lambda a, b: a & b, [
        place != F.col("kept"),
        (F.col(ROW_KEY) != F.col(f"kept.{ROW_KEY}")) | (F.col("first") >= F.col("kept.end"))])
    gone = (runs.join(repeated, "name").filter(later)
            .select(ROW_KEY, F.explode(F.sequence("first", F.col("end") - 1)).alias("line"))
            .groupBy(ROW_KEY).agg(F.collect_set("line").alias("__gone")))
    text = F.col(text_col)

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return (docs.withColumn(ROW_KEY, row_key(id_col, text_col)).join(gone, ROW_KEY, "left")
            .withColumns({text_col: F.when(F.col("__gone").isNull(), text).otherwise(let(F.split(text, "\n"), rest)),
                          "n_removed_lines": F.coalesce(F.size("__gone"), F.lit(0)).cast("long")})
            .select(*without(docs.columns, "n_removed_lines"), "n_removed_lines"))
