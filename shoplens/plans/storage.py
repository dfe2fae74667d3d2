"""Where jobs write their stage tables.

Stage tables go to a shared folder: the session setting
``shoplens.output.dir`` when given, else a folder under the cluster's
reliable checkpoint location (``spark.checkpoint.dir``).  Each job run
writes below its own fresh subfolder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "shoplens.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stage tables (never a machine-local temporary folder)."""
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/shoplens-stages"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder ``<shared root>/<name>/<run id>`` for one job run."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage table as Parquet once and read it back, so that readers scan only the columns they need."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
