"""Getting back what quarantined records still hold: re-routing them under a relaxed schema, and reading
broken ones up to their fault."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.records import parse_records
from jsonflow.functions.salvage import salvaged_records
from jsonflow.functions.schemas import CORRUPT_COL, PERSON_SCHEMA
from jsonflow.operators.routing import filter_corrupt, outcome_class
from jsonflow.plans.ingest import backfill
from jsonflow.plans.person_feed import parsed_person_feed
from jsonflow.session import new_work_dir
from jsonflow.sinks import store

#: The person schema with appointments taken as text, whatever its JSON shape.
RELAXED_PERSON_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("name", "job", "city", "state", "dob")]
    + [T.StructField("appointments_text", T.StringType())]
)
REPARSE_ERROR = "_reparse_error"
#: What a recovered row has in the valid store beside the declared fields: its appointments as text,
#: and the quarantined text, so that it can be traced back. Both are NULL in all other rows.
RECOVERED_FIELDS = [T.StructField("appointments_text", T.StringType()), T.StructField("raw_line", T.StringType())]
STORED_SCHEMA = T.StructType(list(PERSON_SCHEMA.fields) + RECOVERED_FIELDS)


def reparse(quarantined: DataFrame, raw_col: str = "_corrupt_record", keys: tuple[str, ...] = ("line_id", "elem")) -> DataFrame:
    """Parse quarantined text again with appointments as a string field.

    One row per quarantined row: route 'recovered' when the text now parses, else 'corrupt';
    ``raw_line`` always holds the quarantined text.
    """
    staged = quarantined.select(*keys, F.col(raw_col).alias("raw_line"), F.col(raw_col).alias("record"))
    # The relaxed schema names the field after the JSON key it reads.
    schema = T.StructType([T.StructField("appointments" if f.name == "appointments_text" else f.name, f.dataType) for f in RELAXED_PERSON_SCHEMA.fields])
    parsed = parse_records(staged, schema, corrupt_col=REPARSE_ERROR, keep=[*keys, "raw_line"])
    return parsed.select(
        *keys,
        F.when(F.col(REPARSE_ERROR).isNull(), F.lit("recovered")).otherwise(F.lit("corrupt")).alias("route"),
        "name", "job", "city", "state", "dob",
        F.col("appointments").alias("appointments_text"),
        "raw_line",
    )


def recovered_rows(spark: SparkSession, valid_path: str) -> DataFrame:
    """The rows of a valid store that a recovery added."""
    return store.read_valid(spark, valid_path, STORED_SCHEMA).where(F.col("raw_line").isNotNull())


def append_recovered(reparsed: DataFrame, valid_path: str) -> None:
    """Add recovered rows to a valid store. Rows that are there stay untouched, and recovered rows
    that an earlier run added aren't added again."""
    spark = reparsed.sparkSession
    recovered = reparsed.where(F.col("route") == "recovered")
    new = recovered.join(recovered_rows(spark, valid_path).select("line_id", "elem"), ["line_id", "elem"], "left_anti")
    appointments = F.lit(None).cast(PERSON_SCHEMA["appointments"].dataType)
    store.append_valid(new.withColumn("appointments", appointments), valid_path, STORED_SCHEMA)


def reparse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrupt person records re-routed under the relaxed schema: recovered rows are appended to the
    feed's valid store, still-corrupt rows stay in a quarantine, and both are read back."""
    out = new_work_dir(spark, "reparse")
    valid_path, quarantine_path = os.path.join(out, "valid"), os.path.join(out, "still-corrupt")
    backfill(spark, tables_dir, out)
    reparsed = reparse(filter_corrupt(parsed_person_feed(spark, tables_dir)))
    append_recovered(reparsed, valid_path)
    store.write_quarantine(reparsed.where(F.col("route") == "corrupt").withColumnRenamed("raw_line", CORRUPT_COL), quarantine_path, 0)
    fields = RELAXED_PERSON_SCHEMA.fieldNames()
    recovered = recovered_rows(spark, valid_path).select("line_id", "elem", F.lit("recovered").alias("route"), *fields, "raw_line")
    still = store.read_quarantine(spark, quarantine_path).select(
        "line_id", "elem", F.lit("corrupt").alias("route"), *[F.lit(None).cast("string").alias(f) for f in fields], F.col(CORRUPT_COL).alias("raw_line")
    )
    return recovered.unionByName(still)


def salvage(broken: DataFrame, schema: T.StructType = PERSON_SCHEMA, raw_col: str = CORRUPT_COL, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The fields that can still be read from malformed lines: one row for each object with any.

    A text is read up to its end or its first fault, and every member that was whole by then counts.
    ``elem`` is the object's index in an outer array, else 0; ``is_whole`` tells whether the object's end was
    read; ``raw_line`` is the unchanged text. Fields follow the ordinary parse; a wrongly shaped one is NULL.
    NULL texts give no row; repeated lines are read each.
    """
    found = broken.select(*keys, F.col(raw_col).alias("raw_line"), F.inline(salvaged_records(F.col(raw_col))))
    parsed = parse_records(found, schema, corrupt_col=REPARSE_ERROR).drop(REPARSE_ERROR)
    fields = schema.fieldNames()
    return parsed.dropna("all", subset=fields).select(*keys, "elem", *fields, "is_whole", "raw_line")


def salvage_malformed_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What malformed person lines, such as lines cut off midway, still tell of people."""
    parsed = parsed_person_feed(spark, tables_dir, keep_record=True)
    return salvage(parsed.where(outcome_class() == "malformed").select("line_id", CORRUPT_COL))
