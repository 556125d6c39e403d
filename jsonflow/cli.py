"""Command line: run a batch job over a tables folder, or the streaming route over a landing folder.

    python -m jsonflow run JOB TABLES_DIR OUT_DIR
    python -m jsonflow route LANDING_DIR OUT_DIR [--files-per-trigger N] [--continuous SECONDS]
    python -m jsonflow list

``run`` writes the job's result as Parquet to OUT_DIR (which must not exist). ``route`` sends
every record of the landing folder to OUT_DIR/valid or OUT_DIR/quarantine, alerts into
OUT_DIR/alerts, and keeps its checkpoint in OUT_DIR/checkpoint, so running it again picks up only
new files.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from jsonflow.plans import ingest, landing_area, other_feeds, person_feed, recovery, schemas

#: Batch jobs by name; each takes (spark, tables_dir) and returns a DataFrame.
BATCH_JOBS = {
    name: getattr(module, name)
    for module, names in [
        (person_feed, [
            "parse_person_lines", "valid_person_records", "corrupt_person_records", "corrupt_text_only",
            "count_corrupt", "coalesce_person_batches", "parse_person_failfast", "required_field_flags",
            "dedup_person_rows", "dedup_person_by_key", "normalized_person_dedup", "dob_format_check",
            "appointments_flattened", "appointment_name_counts", "field_null_profile", "approx_distinct_people",
            "approx_distinct_people_by_state", "corrupt_class_counts", "person_record_linkage",
        ]),
        (landing_area, [
            "duplicate_line_groups", "redelivered_files", "late_files", "landing_delay_by_producer",
            "approx_line_length_quantiles", "corrupt_rate_by_file", "corrupt_rate_by_producer_day",
            "undeclared_key_counts", "key_spelling_suggestions", "producer_mapping_coverage",
            "producer_quality_scorecard", "file_corrupt_anomaly",
        ]),
        (other_feeds, ["flat_fields_scan", "route_event_props"]),
        (recovery, ["reparse_quarantine"]),
        (schemas, ["infer_feed_schema", "schema_drift_report", "drift_by_producer", "producer_schema_history"]),
        (ingest, [
            "backfill_route_person_feed", "stored_people_scan", "stored_people_sql", "dob_partition_counts",
            "relayout_stored_people", "export_json_lines",
        ]),
    ]
    for name in names
}


def _session() -> SparkSession:
    return SparkSession.builder.appName("jsonflow").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jsonflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a batch job and write its result as Parquet")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    route = sub.add_parser("route", help="route a watched folder of JSON-lines files")
    route.add_argument("landing_dir")
    route.add_argument("out_dir")
    route.add_argument("--files-per-trigger", type=int, default=100)
    route.add_argument("--parquet-lines", action="store_true", help="the folder holds Parquet files of raw lines instead")
    route.add_argument("--continuous", type=str, default=None, help="processing-time trigger, e.g. '1 minute'")
    sub.add_parser("list", help="list the batch jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(BATCH_JOBS)))
        return 0
    spark = _session()
    if args.command == "run":
        BATCH_JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
        return 0
    from jsonflow.functions.records import parse_lines
    from jsonflow.functions.schemas import PERSON_SCHEMA
    from jsonflow.sinks.alerts import table_notifier
    from jsonflow.sinks.store import FILE_KEYS, ROW_KEYS
    from jsonflow.sources.json_files import parse_text_lines, text_stream
    from jsonflow.sources.landing import landing_stream
    from jsonflow.streaming.ingest import route_records
    from jsonflow.streaming.runner import run_to_end

    if args.parquet_lines:
        parsed, keys, prepare = parse_lines(landing_stream(spark, args.landing_dir, args.files_per_trigger), PERSON_SCHEMA, keep=["line_id"]), ROW_KEYS, None
    else:
        parsed, keys, prepare = text_stream(spark, args.landing_dir, args.files_per_trigger), FILE_KEYS, lambda lines: parse_text_lines(lines, PERSON_SCHEMA)
    out = args.out_dir
    query = route_records(
        parsed,
        os.path.join(out, "valid"),
        os.path.join(out, "quarantine"),
        os.path.join(out, "checkpoint"),
        notify=table_notifier(spark, os.path.join(out, "alerts")),
        available_now=args.continuous is None,
        processing_time=args.continuous,
        keys=keys,
        prepare=prepare,
    )
    if args.continuous is None:
        run_to_end(query)
    else:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
