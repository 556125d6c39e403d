"""Landing-area jobs against DuckDB SQL that states their expected rows, on the smallest tables."""

import math

import duckdb
import pytest

from jsonflow.plans import landing_area


@pytest.fixture(scope="module")
def con(small_tables):
    c = duckdb.connect()
    for t in ("feed_lines", "landed_files"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_tables}/{t}.parquet')")
    return c


def _norm(v):
    if isinstance(v, float):
        return round(v, 3)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 3)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize(
    "job,sql",
    [
        (landing_area.late_files, landing_area.LATE_FILES_SQL),
        (landing_area.redelivered_files, landing_area.REDELIVERED_FILES_SQL),
        (landing_area.duplicate_line_groups, landing_area.DUPLICATE_LINE_GROUPS_SQL),
    ],
)
def test_matches_expected_sql(spark, small_tables, con, job, sql):
    got = _rows(job(spark, small_tables).collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want) and len(want) > 0
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, abs_tol=1e-3))


def test_landing_delay_profile(spark, small_tables, con):
    got = {(r.producer, r.feed): r for r in landing_area.landing_delay_by_producer(spark, small_tables).collect()}
    want = con.execute(
        """
        SELECT producer, feed, count(*), count(*) FILTER (WHERE d > 3600), count(*) FILTER (WHERE d < 0), max(d), list(d ORDER BY d)
        FROM (SELECT producer, feed, epoch(landed_at) - epoch(written_at) AS d FROM landed_files WHERE written_at IS NOT NULL)
        GROUP BY producer, feed
        """
    ).fetchall()
    assert len(got) == len(want)
    for producer, feed, n, late, skewed, top, delays in want:
        r = got[(producer, feed)]
        assert (r.n_landings, r.n_late, r.n_skewed) == (n, late, skewed)
        assert math.isclose(r.max_delay_seconds, top, abs_tol=1e-3)
        for q, v in ((0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds), (0.99, r.p99_delay_seconds)):
            rank = math.ceil(q * n)
            lo, hi = delays[max(0, rank - 1 - max(1, n // 100))], delays[min(n - 1, rank - 1 + max(1, n // 100))]
            assert lo - 1e-3 <= v <= hi + 1e-3
