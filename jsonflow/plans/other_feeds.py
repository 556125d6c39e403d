"""Batch jobs on other schemas: the flat person feed and the events table's props text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.records import parse_lines, split_records
from jsonflow.functions.schemas import CORRUPT_COL, FLAT_FIELDS, FLAT_SCHEMA
from jsonflow.sources.tables import feed_lines, read_table

FLAT_FEED = "person_flat"

#: Schema of the events table's props text.
EVENT_PROPS_SCHEMA = T.StructType([T.StructField("k", T.LongType())])


def flat_fields_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat feed read against five string fields with no error column.

    A line that does not read as an object (or array of objects) gives one all-NULL row; any
    appointments key is ignored because it is not in the schema.
    """
    lines = feed_lines(spark, tables_dir, FLAT_FEED).select("line_id", "value")
    split = split_records(lines)
    parsed = F.from_json(F.col("record"), FLAT_SCHEMA, {"mode": "PERMISSIVE"})
    empty = F.struct(*[F.lit(None).cast("string").alias(f) for f in FLAT_FIELDS])
    return split.select("line_id", "elem", F.inline(F.array(F.coalesce(parsed, empty))))


def route_event_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table's props parsed against ``k BIGINT``; a quoted number, a fraction or an
    out-of-range integer is corrupt, and NULL or blank props give no row."""
    events = read_table(spark, tables_dir, "events")
    keep = ["event_id", "ts", "user_id", "event_type", "value"]
    parsed = parse_lines(events.withColumnRenamed("value", "event_value").withColumnRenamed("props", "props_text"),
                         EVENT_PROPS_SCHEMA, value_col="props_text",
                         keep=["event_id", "ts", "user_id", "event_type", "event_value"])
    return parsed.select(*keep[:-1], F.col("event_value").alias("value"), "elem", "k", CORRUPT_COL)
