"""The landing-area tables: raw feed lines, landing events and declared schemas.

``feed_lines`` holds one row per text line of a landed file, ``landed_files`` one row per landing
event and ``declared_fields`` the declared record schemas. Each is a Parquet table named
``<name>.parquet`` inside a tables folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed_lines(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """Raw lines, optionally of one feed; the feed filter is pushed into the Parquet scan."""
    df = read_table(spark, tables_dir, "feed_lines")
    return df.where(F.col("feed") == feed) if feed else df


def landed_files(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "landed_files")
    return df.where(F.col("feed") == feed) if feed else df


def declared_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "declared_fields")


def first_landings(landings: DataFrame) -> DataFrame:
    """Landings that are the first of their path, in landing order (file_id breaks ties).

    A path that lands again is the same file delivered twice; the watched directory holds one
    copy of it, so only its first landing is read. The window is partitioned by path, so rows of
    one path meet in one task and nothing else moves together.
    """
    w = Window.partitionBy("path").orderBy(F.col("landed_at"), F.col("file_id"))
    return landings.withColumn("_landing_rank", F.row_number().over(w)).where(F.col("_landing_rank") == 1).drop("_landing_rank")


def first_landing_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Lines of a feed's first landings, with the landing's timestamps attached.

    Landings are few next to lines (one per 15 to 40 lines), but at scale they are still a large
    table, so this is a plain equi-join on file_id and the optimizer picks the strategy from
    sizes; AQE turns it into a broadcast only when the landing side proves small at run time.
    """
    files = first_landings(landed_files(spark, tables_dir, feed)).select("file_id", "written_at", "landed_at", "path")
    return feed_lines(spark, tables_dir, feed).join(files, "file_id")
