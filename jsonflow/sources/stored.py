"""Reading stored record tables back under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jsonflow.sinks import store


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored valid table read with the declared schema (row keys first, then the record
    fields in declared order); the dob partition column is restored exactly, never inferred."""
    return store.read_valid(spark, path, schema)
