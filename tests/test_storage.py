"""Stored valid table, quarantines, relayout and alerts: round trips, replays and refusals."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.records import parse_lines
from jsonflow.functions.schemas import PERSON_SCHEMA
from jsonflow.operators.route_batch import route_batch
from jsonflow.sinks import alerts, store
from jsonflow.sinks.export import parquet_rewrite

# Made-up person lines for the test, including odd dob values and hostile raw text.
LINES = [
    '{"name":"Ann","dob":"19700101","appointments":[{"name":"Vet"}]}',
    '{"name":"Bo","dob":""}',
    '{"name":"Cy"}',
    '{"name":"Di","dob":"0101"}',
    '{"name":"Ed","dob":"19700101"}',
    '{"name":"Ed","dob":"19700101"}',
    'broken "quote" \\ back\tslash',
    '{"name":"Fa","appointments":"x"}',
    "ünïcødé ✓ {",
]

PERSON_SCHEMA_WITH_KEYS = T.StructType(store.ROW_KEYS + list(PERSON_SCHEMA.fields))


@pytest.fixture()
def parsed(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string")
    return parse_lines(lines, PERSON_SCHEMA, keep=["line_id"])


def test_valid_round_trip_and_replay(spark, parsed, scratch):
    valid, quarantine = os.path.join(scratch, "valid"), os.path.join(scratch, "q")
    sent = []
    for _ in range(2):
        route_batch(parsed, 7, valid, quarantine, notify=sent.append, max_partitions=4)
    back = store.read_valid(spark, valid)
    assert back.columns == ["line_id", "elem", "name", "job", "city", "state", "dob", "appointments"]
    want = sorted((r.line_id, r.dob) for r in parsed.where("_corrupt_record is null").collect())
    assert sorted((r.line_id, r.dob) for r in back.collect()) == want
    assert back.where("dob = ''").count() == 1 and back.where("dob is null").count() == 1
    assert back.where("dob = '0101'").count() == 1
    assert back.where("dob = '19700101'").count() == 3
    q = store.read_quarantine(spark, quarantine).collect()
    assert sorted(r._corrupt_record for r in q) == sorted(LINES[i] for i in (6, 7, 8))
    assert len(sent) == 2 and sent[0]["n_corrupt"] == 3 and sent[0]["batch_id"] == 7


def test_clean_batch_writes_no_quarantine_and_sends_nothing(spark, parsed, scratch):
    sent = []
    route_batch(parsed.where("_corrupt_record is null"), 0, os.path.join(scratch, "v"), os.path.join(scratch, "q"), notify=sent.append)
    assert sent == [] and not os.path.exists(os.path.join(scratch, "q"))


def test_notifier_failure_surfaces(spark, parsed, scratch):
    def refuse(summary):
        raise ConnectionError("alert endpoint down")

    with pytest.raises(ConnectionError):
        route_batch(parsed, 0, None, os.path.join(scratch, "q"), notify=refuse)


def test_stored_alerts_read_back_as_sent(spark, tmp_path):
    notify = alerts.table_notifier(spark, str(tmp_path))
    # Made-up broken lines.
    sent = [{"batch_id": 0, "n_corrupt": 2, "samples": ["", '{"a": "\\"é\n']}, {"batch_id": 7, "n_corrupt": 1, "samples": ["junk"]}]
    for summary in sent:
        notify(summary)
    stored = alerts.read_alerts(spark, str(tmp_path))
    assert stored.schema == alerts.ALERT_SCHEMA
    assert sorted((r.asDict() for r in stored.collect()), key=lambda r: r["batch_id"]) == sent


def test_alert_samples_are_bounded_and_ordered(spark):
    rows = [(i, 0, "x" * (i % 7) + str(i)) for i in range(100)]
    corrupt = spark.createDataFrame(rows, "line_id long, elem int, _corrupt_record string")
    summary = alerts.corrupt_summary(corrupt, 3, max_samples=20, max_sample_chars=4)
    assert summary["n_corrupt"] == 100 and len(summary["samples"]) == 20
    full = sorted(r[2] for r in rows)[:20]
    assert summary["samples"] == [s[:4] for s in full]


def test_json_quarantine_keeps_raw_text(spark, parsed, scratch):
    path = os.path.join(scratch, "jq")
    corrupt = parsed.where("_corrupt_record is not null")
    store.write_quarantine_json(corrupt, path, 1)
    store.write_quarantine_json(corrupt, path, 1)
    back = store.read_quarantine_json(spark, path).collect()
    assert sorted(r.raw_line for r in back) == sorted(LINES[i] for i in (6, 7, 8))
    assert all(r.batch_id == 1 for r in back)


def test_relayout_refuses_overlap_and_keeps_rows(spark, parsed, scratch):
    valid = os.path.join(scratch, "valid")
    route_batch(parsed, 0, valid, None, per_batch=False)
    src = store.read_valid(spark, valid)
    with pytest.raises(ValueError):
        parquet_rewrite(src, valid, os.path.join(valid, "inner"), ["dob"])
    with pytest.raises(ValueError):
        parquet_rewrite(src, valid, scratch, [])
    target = os.path.join(scratch, "by_dob")
    parquet_rewrite(src, valid, target, ["dob"])
    back = spark.read.schema(src.schema).parquet(target).select(*src.columns)
    assert sorted(map(tuple, back.select("line_id", "dob").collect())) == sorted(map(tuple, src.select("line_id", "dob").collect()))


def test_long_partition_values_and_pruned_dates(spark, scratch):
    long_dob = "\N{GRINNING FACE}" * 64
    rows = [(1, 0, long_dob, "s" * 300), (2, 0, "19700101", "x"), (3, 0, None, None)]
    people = spark.createDataFrame(rows, "line_id long, elem int, dob string, state string")
    for missing in ("name", "job", "city"):
        people = people.withColumn(missing, F.lit(None).cast("string"))
    people = people.withColumn("appointments", F.lit(None).cast("array<struct<name:string>>"))
    path = "file://" + os.path.join(scratch, "valid")
    store.write_valid(people, path, 0, per_batch=False)
    assert {r.dob for r in store.read_valid(spark, path).collect()} == {long_dob, "19700101", None}
    some = store.read_valid(spark, path, dobs=["19700101", long_dob])
    assert sorted(r.line_id for r in some.collect()) == [1, 2]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "dob_partition" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    target = os.path.join(scratch, "by_state")
    parquet_rewrite(store.read_valid(spark, path), path, target, ["state"])
    assert spark.read.parquet(target).count() == 3


def test_recovered_rows_join_the_rows_that_are_there(spark, parsed, scratch):
    from jsonflow.plans import recovery

    valid = os.path.join(scratch, "valid")
    route_batch(parsed, 0, valid, None, per_batch=False)
    before = {r.line_id for r in store.read_valid(spark, valid).collect()}
    quarantined = spark.createDataFrame([(50, 0, '{"name":"Gi","dob":"19700101","appointments":"x"}'), (51, 0, "junk")], "line_id long, elem int, _corrupt_record string")
    for _ in range(2):
        recovery.append_recovered(recovery.reparse(quarantined), valid)
    after = [r.line_id for r in store.read_valid(spark, valid).collect()]
    assert sorted(after) == sorted(before | {50})
    assert [(r.dob, r.appointments_text) for r in recovery.recovered_rows(spark, valid).collect()] == [("19700101", "x")]


def test_a_large_one_time_write_makes_one_file_for_each_dob(spark, scratch):
    # Shuffle partitions are far above the advised size here, as those of a large feed are.
    conf = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40000"}
    before = {name: spark.conf.get(name) for name in conf}
    people = spark.range(0, 8000, 1, 8).selectExpr(
        "id line_id", "0 elem", "sha2(string(id), 256) name", "'' job", "'' city", "'' state", "string(19700101 + id % 50) dob", "null appointments"
    )
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        store.write_valid(people, os.path.join(scratch, "people"), 0, per_batch=False)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = [name for _, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")]
    assert len(files) == 50
