"""Removing repeated records.

Every operator here is an aggregation with a map-side partial step: each task first keeps
one row per key, so a hot key (a placeholder person sent a million times) moves at most one row
per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonflow.functions.text import name_key


def drop_duplicates(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``keys`` (all columns by default). NULL equals NULL; arrays compare
    element by element in order.

    On a stream this keeps every key seen in state; use
    :func:`jsonflow.streaming.aggregates.dedup_within_watermark` to bound it by event time.
    """
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def one_per_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order``, with its ``carry`` columns.

    ``min`` over a struct whose leading fields are the order columns picks a whole row, so all
    carried values come from the same input row. NULL keys form their own group.
    """
    packed = F.struct(*[F.col(c) for c in order + [c for c in carry if c not in order]])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + [c for c in carry if c not in order]])


def dedup_by_normalized_name(
    df: DataFrame,
    name_col: str = "name",
    dob_col: str = "dob",
    order: tuple[str, ...] = ("line_id", "elem"),
    carry: tuple[str, ...] = ("name", "job", "city", "state"),
) -> DataFrame:
    """One row per (normalised name, dob): the earliest row by ``order`` and ``n_rows``, the number
    of rows with that key. Rows with a NULL name or dob are left out."""
    keyed = df.where(F.col(name_col).isNotNull() & F.col(dob_col).isNotNull()).withColumn("name_key", name_key(F.col(name_col)))
    packed = F.struct(*[F.col(c) for c in list(order) + [c for c in carry if c not in order]])
    agg = keyed.groupBy("name_key", dob_col).agg(F.min(packed).alias("_row"), F.count(F.lit(1)).alias("n_rows"))
    cols = list(order) + [c for c in carry if c not in order]
    return agg.select("name_key", dob_col, *[F.col(f"_row.{c}").alias(c) for c in cols], "n_rows")
