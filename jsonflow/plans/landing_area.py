"""Batch jobs over the landing area as a whole: repeated lines, redeliveries, late files,
line sizes, corrupt rates and producer quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jsonflow.functions.schemas import FEED_SCHEMAS, PERSON_FIELDS, declared_schema, required_fields
from jsonflow.operators import landing, profile, quality
from jsonflow.plans.person_feed import PERSON_FEED, parsed_person_feed
from jsonflow.sources.tables import declared_fields, feed_lines, landed_files


def duplicate_line_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line texts that arrive two or more times, with occurrences and files."""
    return landing.duplicate_line_groups(feed_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings repeating an earlier landing's path, with delay and a content check."""
    return landing.redelivered_files(landed_files(spark, tables_dir), feed_lines(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Landings long after writing, or before it (producer clock ahead)."""
    return landing.late_files(landed_files(spark, tables_dir), max_delay_seconds)


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: line count and approximate p50/p90/p99 of line length in UTF-8 bytes."""
    return profile.line_length_quantiles(feed_lines(spark, tables_dir))


def corrupt_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed person-feed file: lines, parsed rows, corrupt rows and rate."""
    return landing.corrupt_rate_by_file(
        landed_files(spark, tables_dir, PERSON_FEED),
        feed_lines(spark, tables_dir, PERSON_FEED),
        parsed_person_feed(spark, tables_dir, keep=("file_id",)),
    )


def corrupt_rate_by_producer_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person-feed producer and UTC landing day: parsed rows, corrupt rows and rate."""
    return landing.corrupt_rate_by_producer_day(
        landed_files(spark, tables_dir, PERSON_FEED), parsed_person_feed(spark, tables_dir, keep=("file_id",))
    )


def undeclared_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared top-level keys in person-feed records: objects holding each and producers."""
    parsed = parsed_person_feed(spark, tables_dir, keep=("producer",), keep_record=True)
    return quality.undeclared_keys(parsed, PERSON_FIELDS)


def producer_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and feed: lines, rows, corrupt, incomplete, undeclared-key and repeated-line
    counts, each feed parsed with its own schema in one scan."""
    fields = declared_fields(spark, tables_dir)
    schemas = {feed: declared_schema(fields, feed) for feed in FEED_SCHEMAS}
    return quality.producer_scorecard(feed_lines(spark, tables_dir), schemas)


def file_corrupt_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed person-feed file with parsed rows: its corrupt share against its producer's
    usual rate, a binomial z-score and whether that is abnormal ('high' or 'low')."""
    per_file = corrupt_rate_by_file(spark, tables_dir).where("n_rows > 0")
    return landing.file_corrupt_anomalies(per_file).select(
        "file_id", "producer", "landed_at", "n_rows", "n_corrupt", "corrupt_rate",
        "baseline_rate", "expected_corrupt", "z_score", "anomaly", "is_anomaly",
    )


#: Landings more than an hour after writing ('late') or before it ('skewed'), in DuckDB SQL.
LATE_FILES_SQL = """
SELECT file_id, producer, written_at, landed_at,
       (epoch_us(landed_at) - epoch_us(written_at)) / 1e6 AS lateness_seconds,
       CASE WHEN epoch_us(landed_at) - epoch_us(written_at) > 3600000000 THEN 'late' ELSE 'skewed' END AS kind
FROM landed_files
WHERE written_at IS NOT NULL
  AND (epoch_us(landed_at) - epoch_us(written_at) > 3600000000 OR epoch_us(landed_at) < epoch_us(written_at))
"""

#: Later landings of a path with their delay and whether their lines equal the original's.
REDELIVERED_FILES_SQL = """
WITH ranked AS (
    SELECT file_id, path, landed_at,
           row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS rn
    FROM landed_files
), originals AS (
    SELECT path, file_id AS first_file_id, landed_at AS first_landed_at FROM ranked WHERE rn = 1
), pairs AS (
    SELECT r.file_id, r.path, o.first_file_id,
           (epoch_us(r.landed_at) - epoch_us(o.first_landed_at)) / 1e6 AS delay_seconds
    FROM ranked r JOIN originals o USING (path)
    WHERE r.rn > 1
), later_lines AS (
    SELECT p.file_id, l.line_no, l.value FROM pairs p JOIN feed_lines l ON l.file_id = p.file_id
), first_lines AS (
    SELECT p.file_id, l.line_no, l.value FROM pairs p JOIN feed_lines l ON l.file_id = p.first_file_id
), differing AS (
    SELECT DISTINCT coalesce(a.file_id, b.file_id) AS file_id
    FROM later_lines a FULL JOIN first_lines b ON a.file_id = b.file_id AND a.line_no = b.line_no
    WHERE a.value IS DISTINCT FROM b.value
)
SELECT p.file_id, p.path, p.first_file_id, p.delay_seconds,
       p.file_id NOT IN (SELECT file_id FROM differing) AS same_content
FROM pairs p
"""

#: Non-blank line texts occurring two or more times, with occurrences, files and first line id.
DUPLICATE_LINE_GROUPS_SQL = """
SELECT value, count(*) AS n_lines, count(DISTINCT file_id) AS n_files, min(line_id) AS first_line_id
FROM feed_lines
WHERE NOT regexp_matches(value, '^[ \\t\\r\\n]*$')
GROUP BY value
HAVING count(*) >= 2
"""


def landing_delay_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and feed: landing delay quantiles and late and clock-skewed landings, to size
    the watermarks of the streaming jobs per sender."""
    return landing.landing_delay_profile(landed_files(spark, tables_dir))


def key_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared person-feed keys that look like a declared field in another case or misspelt,
    with the field they most likely mean, to propose mappings to producers."""
    return quality.key_spelling_suggestions(undeclared_key_counts(spark, tables_dir), PERSON_FIELDS)


def producer_mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person-feed producer: incomplete valid records and the share that mapping its
    wrong-case or misspelt keys onto the required fields would complete."""
    required = required_fields(declared_fields(spark, tables_dir), PERSON_FEED)
    parsed = parsed_person_feed(spark, tables_dir, keep=("producer",), keep_record=True)
    return quality.mapping_coverage(parsed, required, PERSON_FIELDS)
