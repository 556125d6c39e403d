"""Inferring the schema present in JSON records and comparing it with a declared schema.

Inference is one distributed aggregation: every record that reads leniently as a JSON object is
parsed into a VARIANT value (same leniency as the record parse: single quotes, trailing text and
repeated keys, the last value winning), and ``schema_of_variant_agg`` merges the value schemas
per group with map-side partial aggregation. The merged schemas then follow the JSON-inference type
rules:

- integers give bigint, other numbers double, true/false boolean, text string;
- objects give structs (fields in name order), arrays an array of the merged element type, an
  array that only ever held nulls or nothing array<string>;
- bigint with double gives double; any other disagreement, or only nulls, gives string, and a
  field widened to string has no children.
"""

from __future__ import annotations

import sys
from contextlib import contextmanager

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.records import reads_as_object
from jsonflow.session import checkpoint_root

# The reader of merged schemas is sent to the Python workers by value; they need nothing of this package.
register_pickle_by_value(sys.modules[__name__])

VARIANT_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
INFERRED_SCHEMA = T.StructType([T.StructField("field_path", T.StringType()), T.StructField("inferred_type", T.StringType())])


#: A whole number written with a fraction, such as 1.0, which a variant would take for an integer.
WHOLE_DECIMAL = r"(?<=[:\[,\s])(-?[0-9]+)\.0+(?=[\s,}\]])"


@contextmanager
def repeated_keys_allowed(spark: SparkSession):
    """Let objects that repeat a key be read as variants, for jobs run meanwhile."""
    previous = spark.conf.get(VARIANT_DUPLICATE_KEYS, None)
    spark.conf.set(VARIANT_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(VARIANT_DUPLICATE_KEYS)
        else:
            spark.conf.set(VARIANT_DUPLICATE_KEYS, previous)


def read_type(text: str, at: int) -> tuple[object, int]:
    """The type that starts at ``at`` in a variant schema, as text, [element] or {field: type}, and
    where it ends."""
    if text.startswith("ARRAY<", at):
        inner, at = read_type(text, at + 6)
        return [inner], at + 1
    if text.startswith("OBJECT<", at):
        fields, at = {}, at + 7
        while text[at] != ">":
            if text[at] == "`":
                end = at + 1
                while text[end] != "`" or text[end + 1] == "`":
                    end += 2 if text[end] == "`" else 1
                name, end = text[at + 1 : end].replace("``", "`"), end + 1
            else:
                end = text.index(":", at)
                name = text[at:end]
            fields[name], at = read_type(text, end + 2)
            at += 2 if text[at] == "," else 0
        return fields, at + 1
    end = at
    while end < len(text) and text[end] not in ",>":
        end = text.index(")", end) + 1 if text[end] == "(" else end + 1
    return text[at:end], end


def json_type(found: object) -> str:
    """The JSON-inference type of a merged variant type."""
    if isinstance(found, dict):
        return f"struct<{','.join(f'{name}:{json_type(found[name])}' for name in sorted(found))}>"
    if isinstance(found, list):
        return f"array<{json_type(found[0])}>"
    if found in ("BIGINT", "BOOLEAN"):
        return found.lower()
    if found.startswith("DECIMAL"):
        return "bigint" if found.endswith(",0)") else "double"
    return "double" if found in ("DOUBLE", "FLOAT") else "string"


def _field_paths(found: object, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, type) of every field, also inside structs and arrays of structs."""
    while isinstance(found, list):
        found = found[0]
    paths = []
    for name in sorted(found) if isinstance(found, dict) else ():
        paths += [(prefix + name, json_type(found[name])), *_field_paths(found[name], f"{prefix}{name}.")]
    return paths


def inferred_fields(records: DataFrame, group_by: list[str] | None = None, record_col: str = "record") -> DataFrame:
    """One row per group and inferred field path with its type.

    Groups may be many and their keys are the senders' choice, so merged schemas stay on the cluster:
    they are stored in the shared checkpoint folder and turned into rows there.
    """
    spark, group_by = records.sparkSession, group_by or []
    text = F.regexp_replace(F.col(record_col), WHOLE_DECIMAL, "$1.5")
    objects = records.where(reads_as_object(F.col(record_col))).select(*group_by, F.from_json(text, "variant").alias("_v"))
    merged = objects.groupBy(*group_by).agg(F.expr("schema_of_variant_agg(_v)").alias("_schema"))
    checkpoint_root(spark)
    with repeated_keys_allowed(spark):
        merged = merged.checkpoint()
    return merged.select(*group_by, F.inline(_schema_rows("_schema")))


@F.udf(returnType=T.ArrayType(INFERRED_SCHEMA), useArrow=False)
def _schema_rows(schema: str | None) -> list[tuple[str, str]]:
    """The field rows of a merged schema; there is one schema per group, so plain Python will do."""
    return _field_paths(read_type(schema, 0)[0]) if schema else []


def declared_paths(declared_fields: DataFrame, schema_name: str | None = None) -> DataFrame:
    """Declared field paths and lower-case types, optionally of one schema."""
    df = declared_fields if schema_name is None else declared_fields.where(F.col("schema_name") == schema_name)
    return df.select(*([] if schema_name else ["schema_name"]), "field_path", F.lower("data_type").alias("declared_type")).dropDuplicates()


def parent_paths(path: F.Column, max_depth: int = 8) -> F.Column:
    """All proper prefixes of a dotted path (``a.b.c`` gives ``a`` and ``a.b``)."""
    parts = F.split(path, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))), lambda n: F.array_join(F.slice(parts, 1, n), ".")).alias("_parents")


def drift(inferred: DataFrame, declared: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Classify every field path in either schema: match, missing, unexpected or type_mismatch.

    Children of a path whose declared and inferred types differ are not listed. ``keys`` are
    grouping columns present in both inputs (producer and feed, say).
    """
    keys = keys or []
    both = inferred.join(declared, keys + ["field_path"], "full_outer")
    status = (
        F.when(F.col("declared_type").isNull(), F.lit("unexpected"))
        .when(F.col("inferred_type").isNull(), F.lit("missing"))
        .when(F.col("declared_type") == F.col("inferred_type"), F.lit("match"))
        .otherwise(F.lit("type_mismatch"))
    )
    classified = both.withColumn("status", status)
    mismatched = classified.where(F.col("status") == "type_mismatch").select(*keys, F.col("field_path").alias("_parent"))
    nested = classified.where(F.col("field_path").contains(".")).select(*keys, "field_path", F.explode(parent_paths(F.col("field_path"))).alias("_parent"))
    hidden = nested.join(mismatched, keys + ["_parent"], "left_semi").select(*keys, "field_path").distinct()
    return classified.join(hidden, keys + ["field_path"], "left_anti").select(*keys, "field_path", "declared_type", "inferred_type", "status")
