"""Splitting raw lines into JSON records and parsing them permissively.

A line carries zero, one or several records:

- a blank line (only spaces, tabs, CR or LF) or an empty top-level array carries none;
- a top-level array whose elements are all objects carries one record per element, each as the
  element's compact JSON text;
- any other line is one record: the line itself.

Each record is then parsed against a declared schema with Spark's JSON reader in PERMISSIVE mode.
A record that is not JSON, is a scalar, an array holding a non-object, or holds a value of the
wrong shape for a declared field keeps its text in the error column. Missing, misspelled and
undeclared keys are not errors: they read as NULL or are dropped.

The parse is written as ``inline(array(from_json(...)))`` with explicit options. That form is
evaluated once per record and keeps the full schema in the parse even when later steps select
only some columns or only count rows, so projection never changes which records are corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.schemas import CORRUPT_COL, with_error_column

#: Whitespace as JSON defines it; a line made only of these carries no record.
BLANK_PATTERN = r"^[ \t\r\n]*$"
ARRAY_PATTERN = r"^[ \t\r\n]*\["


def permissive_options(corrupt_col: str = CORRUPT_COL) -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_col}


def is_blank(value: Column) -> Column:
    """True for NULL and for text made only of JSON whitespace."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def record_texts(value: Column) -> Column:
    """The records a line carries, as an ``array<string>`` (see the module docstring)."""
    is_array = value.rlike(ARRAY_PATTERN)
    elements = F.from_json(value, "array<string>")
    shapes = F.from_json(value, "array<struct<>>")
    only_objects = shapes.isNotNull() & ~F.exists(shapes, lambda e: e.isNull())
    empty = F.array().cast("array<string>")
    return (
        F.when(is_blank(value), empty)
        .when(is_array & only_objects, elements)
        .otherwise(F.array(value))
    )


def split_records(df: DataFrame, column: str = "value", record_col: str = "record", elem_col: str = "elem", keep_empty: bool = False) -> DataFrame:
    """One row per record: the input columns, ``elem`` (0-based index in a top-level array, else 0)
    and the record text. With ``keep_empty``, a line without records gives one row with neither, so
    that lines and records can be counted in one pass (see :func:`starts_line`)."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return df.select("*", explode(record_texts(F.col(column))).alias(elem_col, record_col))


def starts_line(elem_col: str = "elem") -> Column:
    """True for one row of each line, if lines without records were kept."""
    return F.coalesce(F.col(elem_col), F.lit(0)) == 0


def parse_records(
    df: DataFrame,
    schema: T.StructType,
    record_col: str = "record",
    corrupt_col: str = CORRUPT_COL,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse a column of record texts permissively; the record column is replaced by the schema's
    fields and the error column."""
    full = with_error_column(schema, corrupt_col)
    parsed = F.from_json(F.col(record_col), full, permissive_options(corrupt_col))
    keep = keep if keep is not None else [c for c in df.columns if c != record_col]
    return df.select(*keep, F.inline(F.array(parsed)))


def parse_lines(
    lines: DataFrame,
    schema: T.StructType,
    value_col: str = "value",
    corrupt_col: str = CORRUPT_COL,
    keep: list[str] | None = None,
    keep_record: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Split raw lines into records and parse each one permissively.

    The output has the kept line columns (all but the raw value by default), ``elem``, the schema's
    fields and the error column; with ``keep_record`` also the record text as ``record``. With
    ``keep_empty``, lines without records are kept as rows whose ``elem`` is NULL. A narrow per-row map: no shuffle, so it scales with the input and runs inside one stage with the scan.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    split = split_records(lines.select(*keep, value_col), column=value_col, keep_empty=keep_empty)
    out_keep = keep + ["elem"] + (["record"] if keep_record else [])
    return parse_records(split, schema, corrupt_col=corrupt_col, keep=out_keep)


def parse_lines_strict(lines: DataFrame, schema: T.StructType, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split and parse in FAILFAST mode: the job fails on the first corrupt record.

    Missing or NULL fields never fail; only records the permissive parse would mark corrupt do.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    split = split_records(lines.select(*keep, value_col), column=value_col)
    parsed = F.from_json(F.col("record"), schema, {"mode": "FAILFAST"})
    return split.select(*keep, "elem", F.inline(F.array(parsed)))


def record_keys(record: Column) -> Column:
    """Distinct top-level keys of a record that reads as a JSON object, else NULL."""
    return F.array_distinct(F.map_keys(F.from_json(record, "map<string,string>")))


def reads_as_object(record: Column) -> Column:
    """True when the record text reads leniently as a JSON object."""
    return F.from_json(record, "map<string,string>").isNotNull()
