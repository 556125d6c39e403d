"""Reports over whole feeds, on small tables of made-up lines with answers worked out by hand."""

import datetime as dt

import pytest

from jsonflow.plans import landing_area, other_feeds

DAY = dt.datetime(2026, 3, 1, 12)
#: (file_id, producer, feed, landed day, lines)
FILES = [
    (1, "a", "person", 0, ['{"name":"x","dob":"1","email":"e"}', "junk", "", '[{"name":"y","email":1},{"Name":"z"}]']),
    (2, "a", "person", 0, ['{"name":"x","dob":"1","appointments":"bad"}']),
    (3, "b", "person", 1, ['{"name":"w","dob":""}']),
    (4, "b", "person", 1, []),
    (5, "b", "person_flat", 1, ['{"name":5,"job":"j"}', "junk"]),
]
DECLARED = [("person", "name", "string"), ("person", "appointments", "array<struct<name:string>>"), ("person_flat", "name", "string"), ("person_flat", "dob", "string")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    lines = [(100 * i + k, i, k + 1, feed, producer, line) for i, producer, feed, _, found in FILES for k, line in enumerate(found)]
    landed = [(i, f"/landing/{feed}/{i}.json", feed, producer, DAY, DAY + dt.timedelta(days=day), sum(len(v) + 1 for v in found)) for i, producer, feed, day, found in FILES]
    fields = [(schema, k, path, kind, True, path == "name") for k, (schema, path, kind) in enumerate(DECLARED)]
    events = [(i, DAY, 1, "t", 0.5, props) for i, props in enumerate(['{"k":1}', "junk", None, '{"k":"1"}', '[{"k":7},{"k":8}]'], 1)]
    for name, rows, columns in [
        ("feed_lines", lines, "line_id long, file_id long, line_no int, feed string, producer string, value string"),
        ("landed_files", landed, "file_id long, path string, feed string, producer string, written_at timestamp, landed_at timestamp, n_bytes long"),
        ("declared_fields", fields, "schema_name string, position int, field_path string, data_type string, nullable boolean, required boolean"),
        ("events", events, "event_id long, ts timestamp, user_id long, event_type string, value double, props string"),
    ]:
        spark.createDataFrame(rows, columns).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows_of(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_corrupt_rates(spark, tables):
    by_file = rows_of(landing_area.corrupt_rate_by_file(spark, tables))
    assert [(r[0], *r[3:]) for r in by_file] == [(1, 4, 4, 1, 0.25), (2, 1, 1, 1, 1.0), (3, 1, 1, 0, 0.0), (4, 0, 0, 0, None)]
    assert rows_of(landing_area.corrupt_rate_by_producer_day(spark, tables)) == [("a", dt.date(2026, 3, 1), 5, 2, 0.4), ("b", dt.date(2026, 3, 2), 1, 0, 0.0)]


def test_event_props(spark, tables):
    found = other_feeds.route_event_props(spark, tables)
    assert rows_of(found, "event_id", "elem", "k", "_corrupt_record") == [(1, 0, 1, None), (2, 0, None, "junk"), (4, 0, None, '{"k":"1"}'), (5, 0, 7, None), (5, 1, 8, None)]
