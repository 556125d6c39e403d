"""Repairing the stored valid table and quarantine after a faulty ingest.

The landed lines tell which records the tables must hold. Records that are missing, stored more than once, in the
wrong table or not expected at all are found by one grouping over keys. Then only the dobs they touch are written
anew, from the landed lines, as new versions beside the table (see :mod:`jsonflow.sinks.versions`); the quarantine,
which holds few rows, is written anew as a whole. Both change at the same moment, when the run is marked complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.schemas import CORRUPT_COL, PERSON_SCHEMA
from jsonflow.sinks import versions
from jsonflow.sinks.store import BATCH_ID, DOB_PARTITION, FINE_PARTITIONS, ROW_KEYS, gathered, partition_value, read_quarantine, with_dob_from_partition

KEYS = [f.name for f in ROW_KEYS]


def record_faults(expected: DataFrame, valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per faulty record its keys, ``fault`` and ``dobs``, the directory values that it touches.

    ``expected`` holds the parsed records of all landings to be stored, ``valid`` stored rows with their directory
    values. ``fault`` is "missing" if no table holds the record, "misplaced" if only the wrong one does,
    "repeated" if there is more than one row in all, and "unexpected" for rows without a landed record.
    """
    none = F.lit(None).cast("string")
    is_valid = F.col(CORRUPT_COL).isNull()
    dob = F.when(is_valid, F.struct(partition_value(F.col("dob")).alias(DOB_PARTITION)))
    landed = expected.select(*KEYS, F.when(is_valid, "valid").otherwise("corrupt").alias("belongs"), none.alias("found"), dob.alias("dob"))
    in_valid = valid.select(*KEYS, none.alias("belongs"), F.lit("valid").alias("found"), F.struct(DOB_PARTITION).alias("dob"))
    in_quarantine = quarantine.select(*KEYS, none.alias("belongs"), F.lit("corrupt").alias("found"), F.lit(None).cast(f"struct<{DOB_PARTITION}:string>").alias("dob"))
    per_record = (
        landed.unionByName(in_valid)
        .unionByName(in_quarantine)
        .groupBy(*KEYS)
        .agg(
            F.max("belongs").alias("belongs"),
            F.count(F.when(F.col("found") == "valid", 1)).alias("n_valid"),
            F.count(F.when(F.col("found") == "corrupt", 1)).alias("n_corrupt"),
            F.collect_set("dob").alias("dobs"),
        )
    )
    n_right = F.when(F.col("belongs") == "valid", F.col("n_valid")).otherwise(F.col("n_corrupt"))
    n_all = F.col("n_valid") + F.col("n_corrupt")
    fault = F.when(F.col("belongs").isNull(), "unexpected").when(n_all == 0, "missing").when(n_right == 0, "misplaced").when(n_all > 1, "repeated")
    return per_record.select(*KEYS, fault.alias("fault"), "dobs").where(F.col("fault").isNotNull())


def read_repaired(spark: SparkSession, valid_path: str, quarantine_path: str, repaired_path: str, record_schema: T.StructType = PERSON_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """The valid table and the quarantine as last repaired, in their usual columns."""
    runs = versions.finished_runs(spark, repaired_path).numbers
    valid = with_dob_from_partition(versions.current_rows(spark, valid_path, repaired_path, runs, record_schema)).select(*KEYS, *record_schema.fieldNames())
    return valid, read_quarantine(spark, os.path.join(repaired_path, "quarantine", f"run={runs[-1]}") if runs else quarantine_path)


def repair_tables(spark: SparkSession, expected: DataFrame, valid_path: str, quarantine_path: str, repaired_path: str, record_schema: T.StructType = PERSON_SCHEMA) -> DataFrame:
    """Make the tables hold exactly the ``expected`` records, once each; returns the faults found.

    The tables are those of a one-time build, partitioned by dob alone. Sound tables stay as they are. After a
    crash, the tables read as before the run, and the next run repairs them.
    """
    runs = versions.finished_runs(spark, repaired_path).numbers
    stored = versions.current_rows(spark, valid_path, repaired_path, runs, record_schema)
    _, quarantine = read_repaired(spark, valid_path, quarantine_path, repaired_path, record_schema)
    run = versions.next_run(spark, repaired_path)
    report = os.path.join(repaired_path, "faults", f"run={run}")
    record_faults(expected, stored, quarantine).write.parquet(report)
    faults = spark.read.parquet(report)
    if faults.isEmpty():
        return faults
    dobs = faults.select(F.explode("dobs").alias("dob")).select(f"dob.{DOB_PARTITION}").distinct()
    is_valid = F.col(CORRUPT_COL).isNull()
    rows = expected.where(is_valid).select(*KEYS, *record_schema.fieldNames(), partition_value(F.col("dob")).alias(DOB_PARTITION))
    corrupt = expected.where(~is_valid).select(*KEYS, CORRUPT_COL, F.lit(0).cast("long").alias(BATCH_ID))
    corrupt.hint("rebalance").write.partitionBy(BATCH_ID).parquet(os.path.join(repaired_path, "quarantine", f"run={run}"))
    versions.write_version(repaired_path, run, gathered(versions.of_dobs(rows, dobs), DOB_PARTITION, FINE_PARTITIONS), dobs)
    versions.finish_run(spark, repaired_path, run)
    return faults
