"""Batch jobs over the person feed: parsing, routing, dedup and profiles.

Every job starts from :func:`parsed_person_feed`: the feed's lines split into records and parsed
permissively against the nested person schema. The parse is a narrow map fused with the Parquet
scan; only jobs that group or deduplicate shuffle, and each of those pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.functions.records import parse_lines, parse_lines_strict
from jsonflow.functions.multi import parse_lines_by_feed
from jsonflow.functions.schemas import CORRUPT_COL, FEED_SCHEMAS, PERSON_FIELDS, PERSON_SCHEMA, declared_schema, required_fields
from jsonflow.operators import dedup, people, profile, routing
from jsonflow.sources.tables import declared_fields, feed_lines, first_landings, landed_files

PERSON_FEED = "person"
ROW_KEYS = ["line_id", "elem"]
PARSED_COLUMNS = ROW_KEYS + PERSON_FIELDS + [CORRUPT_COL]


def parsed_person_feed(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",), keep_record: bool = False) -> DataFrame:
    """The person feed parsed: kept line columns, elem, the person fields and the error column."""
    lines = feed_lines(spark, tables_dir, PERSON_FEED)
    return parse_lines(lines, PERSON_SCHEMA, keep=list(keep), keep_record=keep_record)


def valid_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return routing.filter_valid(parsed_person_feed(spark, tables_dir, keep))


def parse_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person-feed record with the person fields; corrupt records keep their raw text."""
    return parsed_person_feed(spark, tables_dir).select(*PARSED_COLUMNS)


def valid_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that parsed, all columns kept (the error column is NULL)."""
    return routing.filter_valid(parse_person_lines(spark, tables_dir))


def corrupt_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that failed to parse or had a wrongly shaped field, with their raw text."""
    return routing.filter_corrupt(parse_person_lines(spark, tables_dir))


def corrupt_text_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-text error column alone over all parsed records, unfiltered."""
    return routing.project_corrupt(parsed_person_feed(spark, tables_dir), keys=ROW_KEYS)


def count_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of corrupt person records, as one row."""
    return routing.count_corrupt(parsed_person_feed(spark, tables_dir))


#: Stored size of the lines that one batch holds at most.
BATCH_BYTES = 256 * 1024 * 1024


def coalesce_person_batches(spark: SparkSession, tables_dir: str, n: int = 4, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The parsed records in batches of ``n`` partitions each: the first ``n`` partitions are the first batch,
    and so on. A feed of up to ``batch_bytes`` is one batch; a larger one has more batches, not larger
    partitions. Rows are parsed at full width and moved afterwards, as merging partitions without a shuffle
    would also parse in ``n`` tasks."""
    files = feed_lines(spark, tables_dir).select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    return parse_person_lines(spark, tables_dir).repartition(n * max(1, -(-size // batch_bytes)))


def parse_person_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict parse: the job fails on the first corrupt record; missing fields never fail it."""
    lines = feed_lines(spark, tables_dir, PERSON_FEED)
    return parse_lines_strict(lines, PERSON_SCHEMA, keep=["line_id"]).select(*ROW_KEYS, *PERSON_FIELDS)


def required_field_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid record: the required fields (from the declared-field table) that are NULL."""
    required = required_fields(declared_fields(spark, tables_dir), PERSON_FEED)
    flagged = routing.check_required_fields(valid_rows(spark, tables_dir), required)
    return flagged.select(*ROW_KEYS, "missing_fields")


def dedup_person_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid records over all person fields (line ids are not compared)."""
    return dedup.drop_duplicates(valid_rows(spark, tables_dir).select(*PERSON_FIELDS))


def dedup_person_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid record per exact (name, dob): the one with the smallest (line_id, elem)."""
    return dedup.one_per_key(
        valid_rows(spark, tables_dir),
        keys=["name", "dob"],
        order=ROW_KEYS,
        carry=["job", "city", "state", "appointments"],
    )


def normalized_person_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid record per (normalised name, dob), the earliest, with its number of copies."""
    return dedup.dedup_by_normalized_name(valid_rows(spark, tables_dir))


def dob_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid record's dob is a real yyyyMMdd calendar date."""
    return profile.dob_format_check(valid_rows(spark, tables_dir))


def appointments_flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per appointment of a valid record."""
    return profile.flatten_appointments(valid_rows(spark, tables_dir))


def appointment_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appointment name: elements with it and records holding it."""
    return profile.appointment_name_counts(appointments_flattened(spark, tables_dir))


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared top-level field: NULL and empty counts among valid records."""
    return profile.field_null_profile(valid_rows(spark, tables_dir), PERSON_FIELDS)


def approx_distinct_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct (name, dob) among valid records."""
    return profile.approx_distinct_people(valid_rows(spark, tables_dir))


def approx_distinct_people_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct (name, dob) per state among valid records."""
    return profile.approx_distinct_people(valid_rows(spark, tables_dir), group_by=["state"])


def corrupt_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines broken down by outcome: valid, wrong_shape, malformed, skipped."""
    parsed = parsed_person_feed(spark, tables_dir, keep_record=True)
    return routing.count_by_class(parsed, feed_lines(spark, tables_dir, PERSON_FEED))


def person_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which job, city and state were known of each person in either feed, from when until when."""
    fields = declared_fields(spark, tables_dir)
    schemas = {feed: declared_schema(fields, feed) for feed in FEED_SCHEMAS}
    landings = first_landings(landed_files(spark, tables_dir)).select("file_id", "landed_at")
    lines = feed_lines(spark, tables_dir).join(landings, "file_id")
    parsed = parse_lines_by_feed(lines, schemas, keep=["landed_at", "file_id", "line_no"])
    return people.change_history(people.people_named(routing.filter_valid(parsed)))


def person_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with a name clustered transitively into the people they describe."""
    from jsonflow.operators.linkage import link_people

    return link_people(valid_rows(spark, tables_dir))
