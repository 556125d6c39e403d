"""Streaming jobs on small landing folders written here (made-up landings), with restarts."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from jsonflow.operators.routing import filter_valid
from jsonflow.streaming import aggregates

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def land(folder, file_id, written_hours, lines, order):
    """Write one landing as a Parquet file of raw lines with a modification time in landing order."""
    target = os.path.join(folder, f"file_id={file_id}")
    os.makedirs(target, exist_ok=True)
    written = None if written_hours is None else BASE + dt.timedelta(hours=written_hours)
    table = pa.table(
        {
            "line_id": pa.array([file_id * 100 + i for i in range(len(lines))], pa.int64()),
            "line_no": pa.array(list(range(1, len(lines) + 1)), pa.int32()),
            "feed": ["person"] * len(lines),
            "producer": ["p"] * len(lines),
            "value": lines,
            "path": [f"/landing/person/p/{file_id}.json"] * len(lines),
            "written_at": pa.array([written] * len(lines), pa.timestamp("us", tz="UTC")),
            "landed_at": pa.array([BASE + dt.timedelta(hours=100 + order)] * len(lines), pa.timestamp("us", tz="UTC")),
        }
    )
    path = os.path.join(target, "part-0.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 10_000 + order
    os.utime(path, (stamp, stamp))


def test_repeats_of_a_person_are_dropped_before_they_move(spark):
    rows = [(None if i % 2 else "a", "1", 2**60 + i, [{"name": "x"}]) for i in range(1000)]
    people = spark.createDataFrame(rows, "name string, dob string, file_id long, appointments array<struct<name:string>>").coalesce(1)
    assert sorted(aggregates.first_of_each(people, ["name", "dob"], ["file_id"]).select("file_id", "name").collect()) == [(2**60, "a"), (2**60 + 1, None)]
