"""Names of files relative to the folder they were read from."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def path_below(spark: SparkSession, root: str, file_path: Column) -> Column:
    """The part of a scanned file's path below the folder ``root``, without URL escapes."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, F.lit(top)) + len(top))
