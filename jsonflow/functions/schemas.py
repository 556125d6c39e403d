"""Record schemas of the person feeds and helpers to build schemas from a field table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Name of the in-band error column that holds the raw text of a corrupt record.
CORRUPT_COL = "_corrupt_record"

#: The nested person record, in the column order the jobs output.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("appointments", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ]
)

#: The flat person record: five named string fields and no appointments.
FLAT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("name", "job", "city", "state", "dob")])

PERSON_FIELDS = [f.name for f in PERSON_SCHEMA.fields]
FLAT_FIELDS = [f.name for f in FLAT_SCHEMA.fields]

#: Schema name in the declared-field table for each feed.
FEED_SCHEMAS = {"person": PERSON_SCHEMA, "person_flat": FLAT_SCHEMA}


def with_error_column(schema: T.StructType, corrupt_col: str = CORRUPT_COL) -> T.StructType:
    """The schema plus the nullable string error column, as the permissive parse expects."""
    if corrupt_col in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])


def flat_string_schema(names: str | list[str]) -> T.StructType:
    """A schema of nullable string fields from a list of names or a space-separated string."""
    if isinstance(names, str):
        names = names.split()
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def declared_schema(declared_fields: DataFrame, schema_name: str) -> T.StructType:
    """Build a record schema from the declared-field table.

    The table holds a few rows per schema (one per field path), so collecting the rows of one
    schema is bounded by the schema's size, not by the data. Top-level fields come in
    ``position`` order; dotted paths describe children and are covered by their parent's type.
    """
    rows = (
        declared_fields.where(F.col("schema_name") == schema_name)
        .where(~F.col("field_path").contains("."))
        .select("position", "field_path", "data_type", "nullable")
        .dropDuplicates(["field_path"])
        .orderBy("position")
        .collect()
    )
    return T.StructType(
        [T.StructField(r.field_path, T.DataType.fromDDL(r.data_type), bool(r.nullable)) for r in rows]
    )


def required_fields(declared_fields: DataFrame, schema_name: str) -> list[str]:
    """Top-level fields marked required for a schema, in declared position order."""
    rows = (
        declared_fields.where((F.col("schema_name") == schema_name) & F.col("required"))
        .where(~F.col("field_path").contains("."))
        .select("position", "field_path")
        .dropDuplicates(["field_path"])
        .orderBy("position")
        .collect()
    )
    return [r.field_path for r in rows]
