"""Routing parsed records: valid versus corrupt, required fields, counts and outcome classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonflow.functions.records import reads_as_object, record_texts
from jsonflow.functions.schemas import CORRUPT_COL


def is_valid(corrupt_col: str = CORRUPT_COL) -> Column:
    return F.col(corrupt_col).isNull()


def filter_valid(df: DataFrame, corrupt_col: str = CORRUPT_COL) -> DataFrame:
    """Records that parsed, with all columns."""
    return df.where(F.col(corrupt_col).isNull())


def filter_corrupt(df: DataFrame, corrupt_col: str = CORRUPT_COL) -> DataFrame:
    """The exact complement of :func:`filter_valid` within the parsed records."""
    return df.where(F.col(corrupt_col).isNotNull())


def project_corrupt(df: DataFrame, keys: list[str] | None = None, corrupt_col: str = CORRUPT_COL) -> DataFrame:
    """The error column alone (plus optional key columns), unfiltered: valid records give NULL.

    Safe over :func:`jsonflow.functions.records.parse_lines`, whose parse keeps its full schema
    under projection.
    """
    return df.select(*(keys or []), corrupt_col)


def with_route(df: DataFrame, corrupt_col: str = CORRUPT_COL, route_col: str = "route") -> DataFrame:
    """Adds ``route``: 'valid' when the error column is NULL, else 'corrupt'."""
    return df.withColumn(route_col, F.when(F.col(corrupt_col).isNull(), F.lit("valid")).otherwise(F.lit("corrupt")))


def coalesce_partitions(df: DataFrame, n: int = 4) -> DataFrame:
    """At most ``n`` partitions, merging neighbours without a shuffle; rows are unchanged."""
    return df.coalesce(n)


def check_required_fields(df: DataFrame, required: list[str], out_col: str = "missing_fields") -> DataFrame:
    """Adds the names of required fields whose value is NULL, in the given order (empty if none).

    An empty or white-space string counts as present. The strict parse mode cannot make this
    check: it only rejects malformed records, never absent fields.
    """
    flags = [F.when(F.col(f).isNull(), F.lit(f)) for f in required]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return df.withColumn(out_col, missing)


def count_corrupt(df: DataFrame, corrupt_col: str = CORRUPT_COL) -> DataFrame:
    """One row ``n_corrupt``: a global aggregate, so the row exists even for empty input.

    ``count`` of the error column is a partial aggregate: each task counts its own rows and only
    one number per task is shuffled.
    """
    return df.agg(F.count(F.col(corrupt_col)).cast("bigint").alias("n_corrupt"))


OUTCOME_CLASSES = ("valid", "wrong_shape", "malformed", "skipped")


def outcome_class(corrupt_col: str = CORRUPT_COL, record_col: str = "record") -> Column:
    """Class of a parsed record: valid, wrong_shape (reads as a JSON object but a declared field
    has the wrong shape) or malformed (everything else that is corrupt)."""
    return (
        F.when(F.col(corrupt_col).isNull(), F.lit("valid"))
        .when(reads_as_object(F.col(record_col)), F.lit("wrong_shape"))
        .otherwise(F.lit("malformed"))
    )


def count_by_class(parsed_with_record: DataFrame, lines: DataFrame, corrupt_col: str = CORRUPT_COL, value_col: str = "value") -> DataFrame:
    """Counts of the four outcome classes; every class has a row, zero included.

    ``parsed_with_record`` is the parse output with the record text kept. Skipped lines are
    counted on the raw lines. Both counts are global partial aggregates (one row per task moves),
    joined to a fixed four-row class list.
    """
    spark = lines.sparkSession
    per_class = parsed_with_record.groupBy(outcome_class(corrupt_col).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    skipped = lines.agg(F.count(F.when(F.size(record_texts(F.col(value_col))) == 0, 1)).alias("n")).select(
        F.lit("skipped").alias("class"), "n"
    )
    classes = spark.createDataFrame([(c,) for c in OUTCOME_CLASSES], "class string")
    counts = per_class.unionByName(skipped)
    return classes.join(F.broadcast(counts), "class", "left").select(
        "class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
