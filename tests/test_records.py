"""Record splitting and permissive parsing against the person schema."""

import pytest
from pyspark.sql import functions as F

from jsonflow.functions.records import parse_lines, parse_lines_strict
from jsonflow.functions.schemas import PERSON_SCHEMA

# (line, expected rows as (route, name)); an empty list means the line gives no row.
CASES = [
    ('{"name":"a","dob":"20200102","appointments":[{"name":"x"}]}', [("valid", "a")]),
    ('{"name":"a"}', [("valid", "a")]),
    ('{"nme":"a"}', [("valid", None)]),
    ('{"NAME":"a"}', [("valid", None)]),
    ('{"name":null}', [("valid", None)]),
    ("{}", [("valid", None)]),
    ('{"name":12}', [("valid", "12")]),
    ('{"name":{"k": 1}}', [("valid", '{"k":1}')]),
    ('{"name":true}', [("valid", "true")]),
    ('{"name":"a","dob":"20191340"}', [("valid", "a")]),
    ('{"name":"a","appointments":[]}', [("valid", "a")]),
    ('{"name":"a","appointments":[null,{}]}', [("valid", "a")]),
    ("{'name':'a'}", [("valid", "a")]),
    ('{"name":"a","name":"b"}', [("valid", "b")]),
    ('{"name":"a","_corrupt_record":"x"}', [("valid", "a")]),
    ('{"name":"a"} junk', [("valid", "a")]),
    ('{"name":"a"}{"name":"b"}', [("valid", "a")]),
    ('{"name":"Ra\\u00fc"}', [("valid", "Raü")]),
    ('[{"name":"a"},{"name":"b"}]', [("valid", "a"), ("valid", "b")]),
    ('  [{"name":"a"}, {"name":"b","appointments":"x"}]', [("valid", "a"), ("corrupt", None)]),
    ("[]", []),
    (" ", []),
    ("", []),
    ("\t\r", []),
    ('{"name":"a","dob":"2', [("corrupt", None)]),
    ('{"name":"a",}', [("corrupt", None)]),
    ("plain", [("corrupt", None)]),
    ("42", [("corrupt", None)]),
    ("null", [("corrupt", None)]),
    ('"text"', [("corrupt", None)]),
    ("[1,2]", [("corrupt", None)]),
    ("[null]", [("corrupt", None)]),
    ('[{"name":"a"}, 2]', [("corrupt", None)]),
    ('["{\\"name\\":\\"a\\"}"]', [("corrupt", None)]),
    ('{"name":"a","appointments":"x"}', [("corrupt", "a")]),
    ('{"name":"a","appointments":{"name":"x"}}', [("corrupt", "a")]),
    ('{"name":"a","appointments":[1]}', [("corrupt", "a")]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "line_id long, value string")
    return parse_lines(lines, PERSON_SCHEMA, keep=["line_id"]).cache()


def test_routes_and_names(parsed):
    got = {}
    for r in parsed.collect():
        got.setdefault(r.line_id, []).append((r.elem, "valid" if r._corrupt_record is None else "corrupt", r.name))
    for i, (line, expected) in enumerate(CASES):
        rows = sorted(got.get(i, []))
        assert [e for e, _, _ in rows] == list(range(len(expected))), line
        for (elem, route, name), (want_route, want_name) in zip(rows, expected):
            assert route == want_route, line
            if want_route == "valid" or want_name is not None:
                assert name == want_name, line


def test_corrupt_text_is_the_line_or_the_element(parsed):
    by_line = {r.line_id: r for r in parsed.where("elem = 0").collect()}
    for i, (line, expected) in enumerate(CASES):
        if expected and expected[0][0] == "corrupt":
            assert by_line[i]._corrupt_record == line
    mixed = CASES.index(next(c for c in CASES if c[0].startswith("  [")))
    element = parsed.where(f"line_id = {mixed} and elem = 1").first()
    assert element._corrupt_record == '{"name":"b","appointments":"x"}'


def test_projection_does_not_change_routing(parsed):
    full = parsed.where("_corrupt_record is not null").count()
    assert parsed.select("_corrupt_record").where("_corrupt_record is not null").count() == full
    assert parsed.select("name", "_corrupt_record").where("_corrupt_record is not null").count() == full
    assert parsed.where(F.col("_corrupt_record").isNull()).select("line_id").count() + full == parsed.count()


def test_strict_parse_fails_on_corrupt_but_not_on_missing_fields(spark):
    ok = spark.createDataFrame([(1, '{"nme":"a"}'), (2, "{}"), (3, " ")], "line_id long, value string")
    assert parse_lines_strict(ok, PERSON_SCHEMA, keep=["line_id"]).count() == 2
    bad = spark.createDataFrame([(1, '{"name":"a"}'), (2, "plain")], "line_id long, value string")
    with pytest.raises(Exception):
        parse_lines_strict(bad, PERSON_SCHEMA, keep=["line_id"]).collect()
