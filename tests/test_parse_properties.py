"""Property checks of the record parse on generated lines (made up for the test)."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jsonflow.functions.records import parse_lines
from jsonflow.functions.schemas import CORRUPT_COL, PERSON_FIELDS, PERSON_SCHEMA, with_error_column

text = st.text(alphabet="ab Ü\"'\\{}[]:,0", max_size=6)
value = st.one_of(
    st.builds(lambda s: '"' + s.replace("\\", "").replace('"', "") + '"', text),
    st.integers(-5, 99999999).map(str),
    st.sampled_from(["null", "true", "1.5", "{}", '{"k":1}', "[]", '[{"name":"x"}]', '[null,{}]', '"none"', "[1]"]),
)
key = st.sampled_from(["name", "job", "city", "dob", "appointments", "nme", "Name", "email"])
obj = st.lists(st.tuples(key, value), max_size=5).map(lambda kv: "{" + ",".join(f'"{k}":{v}' for k, v in kv) + "}")
line = st.one_of(
    obj,
    obj.map(lambda o: o[: max(1, len(o) // 2)]),
    obj.map(lambda o: o + " tail"),
    st.sampled_from(["plain", "42", "null", "{'name':'q'}", '{"name":"a",}', "", "  "]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_valid_and_corrupt_partition_the_rows(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    parsed = parse_lines(df, PERSON_SCHEMA, keep=["line_id"])
    n = parsed.count()
    n_valid = parsed.where(F.col(CORRUPT_COL).isNull()).select("line_id").count()
    n_corrupt = parsed.select(CORRUPT_COL).where(F.col(CORRUPT_COL).isNotNull()).count()
    assert n_valid + n_corrupt == n
    assert n == sum(1 for v in lines if v.strip(" \t\r\n"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_agrees_with_the_json_file_reader(spark, scratch, lines):
    folder = os.path.join(scratch, f"lines-{abs(hash(tuple(lines)))}")
    os.makedirs(folder, exist_ok=True)
    kept = [v for v in lines if "\n" not in v and "\r" not in v]
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(kept) + "\n")
    reader = (
        spark.read.schema(with_error_column(PERSON_SCHEMA))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COL)
        .json(folder)
        .cache()
    )
    want = sorted(repr((r[CORRUPT_COL] is None, tuple(r[f] for f in PERSON_FIELDS) if r[CORRUPT_COL] is None else None)) for r in reader.collect())
    df = spark.createDataFrame(list(enumerate(kept)), "line_id long, value string")
    ours = parse_lines(df, PERSON_SCHEMA, keep=["line_id"]).collect()
    got = sorted(repr((r[CORRUPT_COL] is None, tuple(r[f] for f in PERSON_FIELDS) if r[CORRUPT_COL] is None else None)) for r in ours)
    reader.unpersist()
    assert got == want
