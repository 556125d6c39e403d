"""The command line runs batch jobs and the streaming route."""

import os

from jsonflow import cli
from jsonflow.sinks import store


def test_list_and_run(spark, small_tables, scratch, capsys):
    assert cli.main(["list"]) == 0
    assert "parse_person_lines" in capsys.readouterr().out
    out = os.path.join(scratch, "count")
    assert cli.main(["run", "count_corrupt", small_tables, out]) == 0
    assert spark.read.parquet(out).first().n_corrupt > 0


def test_route_command(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    landing = os.path.join(scratch, "landing", "file_id=1")
    os.makedirs(landing)
    # Made-up landed lines for the test.
    lines = ['{"name":"a","dob":"1"}', "junk"]
    pq.write_table(
        pa.table(
            {
                "line_id": pa.array([1, 2], pa.int64()),
                "line_no": pa.array([1, 2], pa.int32()),
                "feed": ["person", "person"],
                "producer": ["p", "p"],
                "value": lines,
                "path": ["/l/1.json", "/l/1.json"],
                "written_at": pa.array([None, None], pa.timestamp("us", tz="UTC")),
                "landed_at": pa.array([None, None], pa.timestamp("us", tz="UTC")),
            }
        ),
        os.path.join(landing, "part-0.parquet"),
    )
    out = os.path.join(scratch, "routed")
    assert cli.main(["route", "--parquet-lines", os.path.dirname(landing), out]) == 0
    assert [r.line_id for r in store.read_valid(spark, os.path.join(out, "valid")).collect()] == [1]
    assert [r.line_id for r in store.read_quarantine(spark, os.path.join(out, "quarantine")).collect()] == [2]


def test_route_command_on_text_files(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "routed")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.json"), "w", encoding="utf-8") as file:
        file.write('{"name":"a","dob":"1"}\njunk\n')  # made-up lines for the test
    assert cli.main(["route", landing, out]) == 0
    assert [(r.line_no, r.name) for r in store.read_valid(spark, os.path.join(out, "valid"), keys=store.FILE_KEYS).collect()] == [(1, "a")]
    assert [r.line_no for r in store.read_quarantine(spark, os.path.join(out, "quarantine"), store.FILE_KEYS).collect()] == [2]
