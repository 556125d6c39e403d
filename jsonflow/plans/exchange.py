"""Publishing a feed as JSON-lines files and routing those files back in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.functions.schemas import PERSON_FIELDS, PERSON_SCHEMA
from jsonflow.operators.route_batch import route_batch
from jsonflow.sinks import alerts, store
from jsonflow.sources.json_files import json_lines_scan


def write_lines(lines: DataFrame, path: str, value_col: str = "value") -> None:
    """Write a column of raw lines as JSON-lines text files (appended under unique names)."""
    lines.select(value_col).write.mode("append").option("lineSep", "\n").text(path)


def route_json_files(spark: SparkSession, files_dir: str, out_dir: str, notify: alerts.Notifier | None = None) -> dict | None:
    """Route a folder of JSON-lines files into ``out_dir``/valid and ``out_dir``/quarantine, as the
    backfill does for the landing tables.

    Text files carry no line ids, so each record gets one from its file split and position
    (stable for the same files and splits).
    """
    parsed = json_lines_scan(spark, files_dir, PERSON_SCHEMA).withColumn("line_id", F.monotonically_increasing_id())
    return route_batch(parsed, 0, os.path.join(out_dir, "valid"), os.path.join(out_dir, "quarantine"), notify=notify, per_batch=False)


def valid_person_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored valid records with the number of appointments (0 when absent)."""
    valid = store.read_valid(spark, os.path.join(out_dir, "valid"))
    return valid.select(
        *[f for f in PERSON_FIELDS if f != "appointments"],
        F.coalesce(F.size("appointments"), F.lit(0)).cast("int").alias("n_appointments"),
    )
