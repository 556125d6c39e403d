"""Schema inference type rules and drift statuses on records built here."""

from pyspark.sql import functions as F

from jsonflow.functions.records import split_records
from jsonflow.operators import schema_inference as si

LINES = [
    '{"name":"a","n":1,"f":1.5,"b":true,"o":null,"e":[],"tags":["x"],"appointments":[{"name":"v"}]}',
    '{"name":"b","n":2.5,"b":1,"nested":{"z":1,"a":"t"},"appointments":"none"}',
    "{'name':'c','name':'d','Name':'e'}",
    '[{"k":1},{"k":2}]',
    '[{"m":1}, 3]',
    "not json",
    " ",
]


def inferred(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id long, value string")
    rows = si.inferred_fields(split_records(lines)).collect()
    return {r.field_path: r.inferred_type for r in rows}


def test_type_rules(spark):
    got = inferred(spark)
    assert got["name"] == "string" and got["Name"] == "string"
    assert got["n"] == "double"
    assert got["f"] == "double"
    assert got["b"] == "string"
    assert got["o"] == "string"
    assert got["e"] == "array<string>"
    assert got["tags"] == "array<string>"
    assert got["nested"] == "struct<a:string,z:bigint>"
    assert got["nested.a"] == "string" and got["nested.z"] == "bigint"
    assert got["appointments"] == "string"
    assert "appointments.name" not in got
    assert got["k"] == "bigint"
    assert "m" not in got


def test_drift_statuses(spark):
    declared = spark.createDataFrame(
        [("name", "string"), ("appointments", "array<struct<name:string>>"), ("appointments.name", "string"), ("city", "string")],
        "field_path string, declared_type string",
    )
    found = spark.createDataFrame(
        [("name", "string"), ("appointments", "string"), ("nme", "string")], "field_path string, inferred_type string"
    )
    got = {r.field_path: r.status for r in si.drift(found, declared).collect()}
    assert got == {"name": "match", "appointments": "type_mismatch", "city": "missing", "nme": "unexpected"}


def test_grouped_inference(spark):
    lines = spark.createDataFrame([("p", '{"a":1}'), ("p", '{"a":"x"}'), ("q", '{"a":2}'), ("r", "junk")], "producer string, value string")
    rows = si.inferred_fields(split_records(lines), ["producer"]).collect()
    got = {(r.producer, r.field_path): r.inferred_type for r in rows}
    assert got == {("p", "a"): "string", ("q", "a"): "bigint"}
    assert spark.conf.get(si.VARIANT_DUPLICATE_KEYS, "false") in ("false", None)


def test_whole_decimals_are_doubles(spark):
    texts = ['{"a":1.0,"b":[100.0, 2.0],"c":1,"d":"1.0","e":{"f g":-3.00}}', '{"c":1.0}']
    lines = spark.createDataFrame(enumerate(texts), "line_id long, value string")
    got = {r.field_path: r.inferred_type for r in si.inferred_fields(split_records(lines)).collect()}
    assert got == {"a": "double", "b": "array<double>", "c": "double", "d": "string", "e": "struct<f g:double>", "e.f g": "double"}
