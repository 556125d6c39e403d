"""Routing one bounded batch of parsed records to the valid table and the quarantine.

The same step serves the batch backfill and every micro-batch of the streaming ingest: write valid
rows, write corrupt rows if there are any, then alert. Each route is one pass over the input, which
is cheaper at scale than keeping the parsed records. The alert is made from the stored quarantine, so it
goes out only after that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.schemas import CORRUPT_COL, PERSON_SCHEMA
from jsonflow.sinks import alerts, store


def route_batch(
    parsed: DataFrame,
    batch_id: int,
    valid_path: str | None,
    quarantine_path: str | None,
    notify: alerts.Notifier | None = None,
    max_partitions: int | None = None,
    record_schema=PERSON_SCHEMA,
    quarantine_format: str = "parquet",
    per_batch: bool = True,
    keys: list[T.StructField] = store.ROW_KEYS,
) -> dict | None:
    """Write one batch's routes; returns the alert sent, if any."""
    corrupt = parsed.where(F.col(CORRUPT_COL).isNotNull())
    if valid_path is not None:
        store.write_valid(parsed.where(F.col(CORRUPT_COL).isNull()), valid_path, batch_id, record_schema, max_partitions=max_partitions, per_batch=per_batch, keys=keys)
    if corrupt.isEmpty():
        return None
    few = corrupt.hint("rebalance", max_partitions) if max_partitions else corrupt.hint("rebalance")
    if quarantine_path is not None and quarantine_format == "json":
        store.write_quarantine_json(few, quarantine_path, batch_id)
    elif quarantine_path is not None:
        store.write_quarantine(few, quarantine_path, batch_id, keys=keys)
        corrupt = store.read_quarantine(parsed.sparkSession, quarantine_path, keys).where(F.col(store.BATCH_ID) == batch_id)
    return alerts.alert_corrupt(corrupt, batch_id, notify) if notify is not None else None
