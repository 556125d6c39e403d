"""Routing, dedup and profile operators on small rows built here, with odd rows included."""

import datetime
import unicodedata

from pyspark.sql import functions as F

from jsonflow.functions.records import parse_lines
from jsonflow.functions.schemas import PERSON_FIELDS, PERSON_SCHEMA
from jsonflow.operators import dedup, routing

LINES = [
    '{"name":"Ann","dob":"19700101","city":"X","appointments":[{"name":"Vet"},{"name":"Vet"}]}',
    '{"name":"Ann","dob":"19700101","city":"X","appointments":[{"name":"Vet"},{"name":"Vet"}]}',
    '{"name":"  ann ","dob":"19700101","city":"Y"}',
    '{"name":"Ann","dob":"19700102","appointments":[null,{},{"name":""}]}',
    '{"nme":"Bob","dob":"20000229"}',
    '{"name":"Cy","dob":"19990229"}',
    '{"name":"Dee","dob":""}',
    '{"name":"Eve","dob":"2001-01-01","job":" "}',
    '{"name":"Fay","dob":"20011301"}',
    '{"name":"Gus","dob":20010101}',
    "broken {",
    '{"name":"Hal","appointments":"none"}',
    " ",
]


def parsed(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string")
    return parse_lines(lines, PERSON_SCHEMA, keep=["line_id"])


def test_valid_and_corrupt_partition_the_rows(spark):
    p = parsed(spark)
    assert p.count() == 12
    assert routing.filter_valid(p).count() + routing.filter_corrupt(p).count() == 12
    assert routing.count_corrupt(p).first().n_corrupt == 2
    assert routing.count_corrupt(p.where("1 = 0")).collect()[0].n_corrupt == 0


def test_required_fields_and_coalesce(spark):
    p = routing.filter_valid(parsed(spark))
    flags = {r.line_id: r.missing_fields for r in routing.check_required_fields(p, ["name", "dob"]).collect()}
    assert flags[0] == [] and flags[4] == ["name"] and flags[6] == []
    assert routing.coalesce_partitions(p.repartition(9), 4).rdd.getNumPartitions() <= 4


def test_dedup_rows_and_keys(spark):
    valid = routing.filter_valid(parsed(spark))
    distinct_rows = dedup.drop_duplicates(valid.select(*PERSON_FIELDS)).count()
    brute = {tuple(str(r[f]) for f in PERSON_FIELDS) for r in valid.collect()}
    assert distinct_rows == len(brute)
    keyed = dedup.one_per_key(valid, ["name", "dob"], ["line_id", "elem"], ["job", "city", "state", "appointments"])
    got = {(r.name, r.dob): r.line_id for r in keyed.collect()}
    want = {}
    for r in sorted(valid.collect(), key=lambda r: (r.line_id, r.elem)):
        want.setdefault((r.name, r.dob), r.line_id)
    assert got == want


def test_normalized_dedup(spark):
    valid = routing.filter_valid(parsed(spark))
    rows = {(r.name_key, r.dob): (r.line_id, r.n_rows) for r in dedup.dedup_by_normalized_name(valid).collect()}
    assert rows[("ann", "19700101")] == (0, 3)

    def key(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).lower()

    want = {}
    for r in valid.collect():
        if r.name is not None and r.dob is not None:
            want.setdefault((key(r.name), r.dob), 0)
            want[(key(r.name), r.dob)] += 1
    assert {k: v[1] for k, v in rows.items()} == want


def test_outcome_classes(spark):
    lines = spark.createDataFrame(list(enumerate(LINES + ["[]", "[1]"])), "line_id long, value string")
    p = parse_lines(lines, PERSON_SCHEMA, keep=["line_id"], keep_record=True)
    got = {r["class"]: r.n for r in routing.count_by_class(p, lines).collect()}
    assert got == {"valid": 10, "wrong_shape": 1, "malformed": 2, "skipped": 2}


def test_producer_scorecard(spark):
    from jsonflow.functions.schemas import FEED_SCHEMAS
    from jsonflow.operators.quality import producer_scorecard

    rows = [
        (1, "p", "person", '{"name":"a","dob":"1","email":"x"}'),
        (2, "p", "person", '{"name":"a","dob":"1","email":"x"}'),
        (3, "p", "person_flat", '{"name":"a","dob":"1","email":"x"}'),
        (4, "p", "person", "junk"),
        (5, "p", "person", " "),
        (6, "p", "person", " "),
        (7, "q", "person_flat", '{"name":"b","appointments":"x"}'),
        (8, "q", "person_flat", '{"name":"b","appointments":"x"}'),
        (9, "q", "person", '{"name":"c","appointments":"x"}'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, producer string, feed string, value string")
    got = {(r.producer, r.feed): r for r in producer_scorecard(lines, FEED_SCHEMAS).collect()}
    p = got[("p", "person")]
    assert (p.n_lines, p.n_rows, p.n_corrupt, p.n_incomplete, p.n_undeclared, p.n_repeat_lines) == (5, 3, 1, 0, 2, 1)
    flat = got[("p", "person_flat")]
    assert (flat.n_rows, flat.n_undeclared, flat.n_repeat_lines) == (1, 1, 1)
    q = got[("q", "person_flat")]
    assert (q.n_rows, q.n_corrupt, q.n_incomplete, q.n_undeclared, q.n_repeat_lines) == (2, 0, 2, 2, 1)
    assert got[("q", "person")].n_corrupt == 1 and got[("q", "person")].corrupt_rate == 1.0


def test_key_spelling_suggestions(spark):
    from jsonflow.operators.quality import key_spelling_suggestions

    keys = spark.createDataFrame(
        [("nme", 5, 2), ("Name", 3, 1), ("CITY", 1, 1), ("email", 4, 2), ("appointment", 1, 1)],
        "key_name string, n_rows long, n_producers long",
    )
    got = {r.key_name: (r.suggested_field, r.match) for r in key_spelling_suggestions(keys, PERSON_FIELDS).collect()}
    assert got == {"nme": ("name", "spelling"), "Name": ("name", "case"), "CITY": ("city", "case"), "appointment": ("appointments", "spelling")}


def test_file_corrupt_anomalies(spark):
    from jsonflow.operators.landing import file_corrupt_anomalies

    files = [(i, "p", 20, 1) for i in range(10)] + [(99, "p", 20, 12), (100, "q", 3, 3)]
    per_file = spark.createDataFrame(files, "file_id long, producer string, n_rows long, n_corrupt long")
    got = {r.file_id: r for r in file_corrupt_anomalies(per_file).collect()}
    assert got[99].anomaly == "high" and got[99].z_score > 3
    assert all(not got[i].is_anomaly for i in range(10))
    assert not got[100].is_anomaly  # too few rows to judge
    assert 0 < got[0].baseline_rate < 1


def test_mapping_coverage(spark):
    from jsonflow.operators.quality import mapping_coverage

    rows = [
        (1, "p", '{"nme":"a","dob":"1"}'),
        (2, "p", '{"Name":"a","DOB":"1"}'),
        (3, "p", '{"Name":null,"dob":"1"}'),
        (4, "p", '{"name":"a","dob":"1"}'),
        (5, "p", '{"email":"a","dob":"1"}'),
        (6, "q", "junk"),
        (7, "r", '{"name":"a","job":"1"}'),  # job is a field of its own, not a misspelt dob
    ]
    lines = spark.createDataFrame(rows, "line_id long, producer string, value string")
    parsed = parse_lines(lines, PERSON_SCHEMA, keep=["producer"], keep_record=True)
    got = {r.producer: (r.n_valid, r.n_incomplete, r.n_recoverable) for r in mapping_coverage(parsed, ["dob", "name"], ["name", "job", "city", "state", "dob"]).collect()}
    assert got == {"p": (5, 4, 2), "r": (1, 1, 0)}


def test_larger_feeds_have_more_batches_of_four_partitions(spark, tmp_path):
    from jsonflow.plans.person_feed import coalesce_person_batches, parse_person_lines

    # Made-up lines.
    rows = [(i, "person", f'{{"name":"P{i}"}}' if i % 5 else "junk") for i in range(100)]
    lines = tmp_path / "feed_lines.parquet"
    spark.createDataFrame(rows, "line_id long, feed string, value string").coalesce(1).write.parquet(str(lines))
    size = sum(f.stat().st_size for f in lines.glob("*.parquet"))
    batches = [coalesce_person_batches(spark, str(tmp_path), batch_bytes=size // parts + 1) for parts in (1, 3)]
    assert [b.rdd.getNumPartitions() for b in batches] == [4, 12]
    want = parse_person_lines(spark, str(tmp_path))
    assert all(b.exceptAll(want).isEmpty() and want.exceptAll(b).isEmpty() for b in batches)
