"""Starting streaming queries and the per-batch changelog sink."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jsonflow.session import held_setting
from jsonflow.sinks.store import grouped_listing


def start(
    writer: DataStreamWriter, checkpoint: str, available_now: bool = True, processing_time: str | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query with its checkpoint. ``available_now`` processes everything present and
    stops, which suits scheduled incremental runs; otherwise it runs on a processing-time
    trigger until stopped. The query lists its new files with many of them in one task.

    Each micro-batch writes files for every partition of the query's state, even for empty ones:
    ``state_partitions`` suits a small state. A restart keeps the number that the checkpoint began with."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    spark = SparkSession.active()
    with ExitStack() as settings:  # the query keeps the settings that it starts with
        settings.enter_context(grouped_listing(spark))
        if state_partitions:
            settings.enter_context(held_setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)))
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_changelog(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows a micro-batch emitted under ``batch_id=<id>``; a replay replaces them."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows a query emitted, with their batch ids."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_batch(changelog: DataFrame) -> DataFrame:
    """The rows of the newest batch (complete output mode re-emits the whole table)."""
    last = changelog.agg(F.max("batch_id").alias("_last"))
    return changelog.join(F.broadcast(last), changelog.batch_id == last._last).drop("_last")
