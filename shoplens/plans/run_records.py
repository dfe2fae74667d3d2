"""Records of model runs in the form of the run log."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from ..sources import sinks

SCHEMA = ("run_id string, experiment string, run string, start_time timestamp, status string, metrics map<string,double>, "
          "params map<string,string>")


def run_record(experiment: str, run: str, metrics: Mapping[str, float], params: Mapping[str, str] | None = None) -> tuple:
    """A finished run with a new id."""
    return uuid.uuid4().hex, experiment, run, datetime.now(timezone.utc), "FINISHED", dict(metrics), dict(params or {})


def write_runs(spark: SparkSession, records: Sequence[tuple], root: str) -> None:
    """Write the records below a new folder."""
    sinks.write_table(spark.createDataFrame(list(records), SCHEMA), f"{root}/run_log")
