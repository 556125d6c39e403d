"""One alert per batch with corrupt records: batch id, count and a bounded sample.

The summary is computed on the cluster: a count, and the smallest raw lines taken with a
per-task top-k, so at most ``max_samples`` rows (each cut to ``max_sample_chars`` characters)
ever reach the caller, however large the batch. The caller supplies ``notify`` (for example an
HTTP POST); its failures propagate, so a failed alert fails the batch and is retried with it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.schemas import CORRUPT_COL
from jsonflow.session import path_exists

Notifier = Callable[[dict], None]
ALERT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_corrupt", T.LongType()), T.StructField("samples", T.ArrayType(T.StringType()))]
)


def corrupt_summary(corrupt: DataFrame, batch_id: int, n_corrupt: int | None = None, max_samples: int = 20, max_sample_chars: int = 1000, corrupt_col: str = CORRUPT_COL) -> dict:
    """Count and the smallest raw lines in binary string order (repeats kept), each cut to a
    bounded prefix."""
    if n_corrupt is None:
        n_corrupt = corrupt.count()
    rows = corrupt.select(corrupt_col).orderBy(corrupt_col).limit(max_samples).select(F.substring(corrupt_col, 1, max_sample_chars).alias("s")).collect()
    return {"batch_id": int(batch_id), "n_corrupt": int(n_corrupt), "samples": [r.s for r in rows]}


def alert_corrupt(corrupt: DataFrame, batch_id: int, notify: Notifier, n_corrupt: int | None = None, max_samples: int = 20, max_sample_chars: int = 1000) -> dict | None:
    """Send one summary for a batch with corrupt rows; nothing for a clean batch."""
    if n_corrupt is None:
        n_corrupt = corrupt.count()
    if n_corrupt == 0:
        return None
    summary = corrupt_summary(corrupt, batch_id, n_corrupt, max_samples, max_sample_chars)
    notify(summary)
    return summary


def table_notifier(spark: SparkSession, folder: str) -> Notifier:
    """A notifier that stores each alert as a one-row JSON table ``batch-<id>`` under a folder
    (any Hadoop file system); a replayed batch overwrites its own entry. Useful as an audit log
    beside a network notifier, and as the notifier of record in tests."""

    def notify(summary: dict) -> None:
        # Literals, as rows from a Python list would start a Python worker on an executor.
        samples = F.array(*[F.lit(text) for text in summary["samples"]]).cast("array<string>")
        row = spark.range(0, 1, 1, 1).select(F.lit(summary["batch_id"]).alias("batch_id"), F.lit(summary["n_corrupt"]).alias("n_corrupt"), samples.alias("samples"))
        row.write.mode("overwrite").json(f"{folder.rstrip('/')}/batch-{summary['batch_id']:012d}")

    return notify


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts stored by :func:`table_notifier`, one row per batch."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).json(f"{folder.rstrip('/')}/batch-*")


def http_notifier(url: str, timeout: float = 10.0) -> Notifier:
    """A notifier that POSTs the summary as JSON and raises on a non-2xx answer."""
    import urllib.request

    def notify(summary: dict) -> None:
        body = json.dumps(summary, ensure_ascii=False).encode("utf-8")
        req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"}, method="POST")
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            if not 200 <= resp.status < 300:
                raise RuntimeError(f"alert for batch {summary['batch_id']} rejected with HTTP {resp.status}")

    return notify
