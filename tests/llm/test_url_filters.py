"""Dated URL filter lists on made-up captures."""

import datetime as dt

from jsonflow.llm.url_filters import filter_captures


def day(n):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)


def test_captures_are_judged_as_of_their_fetch_time(spark):
    changes = [
        ("block", "bad.org", None, "add", day(10)),
        ("block", "bad.org", None, "remove", day(20)),
        ("block", "bad.org", None, "add", day(30)),
        ("block", "bad.org", None, "add", day(30)),
        ("allow", "bad.org/ok", True, "add", day(0)),
        ("block", None, None, "add", day(0)),
        ("block", "late.net", None, None, day(0)),
    ]
    urls = [
        (1, "http://www.BAD.org/x", 5, False), (2, "http://www.bad.org/x", 10, True), (3, "http://bad.org", 20, False), (4, "https://u@bad.org:80/ok/page?q#f", 31, False),
        (5, "http://bad.org/okay", 31, True), (6, "http://notbad.org/", 31, False), (7, None, 31, False), (8, "not a url", 31, False), (9, "http://late.net/", 31, False), (10, "", 31, False),
    ]
    captures = spark.createDataFrame([(i, u, day(d), "x") for i, u, d, _ in urls] + [(11, "http://bad.org/", None, "x")], "page_id long, url string, fetched_at timestamp, entry string")
    rows = spark.createDataFrame(changes, "list_name string, entry string, allows boolean, action string, changed_at timestamp")
    found = {r.page_id: r.blocked for r in filter_captures(captures, rows).collect()}
    assert found == {i: b for i, _, _, b in urls} | {11: False}
    assert filter_captures(captures, rows.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), rows).count() == 0
