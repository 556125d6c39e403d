"""Exports: JSON-lines publication and Parquet relayout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonflow.sinks.store import partition_value

#: Suffix of the directory copies of partition columns (the data columns stay exact).
PARTITION_SUFFIX = "_partition"


def json_lines_export(df: DataFrame, path: str) -> None:
    """Publish rows as JSON-lines files under ``path``.

    Each run adds new files with unique names (append mode never replaces or removes old ones)
    and NULL fields are left out of the JSON, never written as null.
    """
    df.write.mode("append").option("ignoreNullFields", "true").option("lineSep", "\n").json(path)


def _normalized(path: str) -> str:
    if "://" in path:
        return path.rstrip("/") + "/"
    return os.path.abspath(path).rstrip("/") + "/"


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    na, nb = _normalized(a), _normalized(b)
    return na.startswith(nb) or nb.startswith(na)


def parquet_rewrite(df: DataFrame, source_path: str, target_path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Copy a stored table into a new Parquet layout; an empty ``partition_by`` writes it flat.

    A target inside the source, or containing it, is refused before anything is written. Each
    partition column is written as a directory copy (``<col>_partition``) while the column itself
    stays in the files, so values such as empty strings or digit strings read back unchanged.
    Rows are rebalanced on the target partition columns first, so each target directory gets a
    few well-sized files instead of one file per input split.
    """
    if paths_overlap(source_path, target_path):
        raise ValueError(f"target {target_path!r} overlaps source {source_path!r}")
    out = df
    part_cols = []
    for c in partition_by:
        out = out.withColumn(c + PARTITION_SUFFIX, partition_value(F.col(c).cast("string")))
        part_cols.append(c + PARTITION_SUFFIX)
    out = out.hint("rebalance", *part_cols) if part_cols else out.hint("rebalance")
    writer = out.write.mode("errorifexists")
    if part_cols:
        writer = writer.partitionBy(*part_cols)
    writer.parquet(target_path)
