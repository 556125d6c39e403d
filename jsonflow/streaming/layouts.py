"""Watching a landing stream for changes of its senders' record layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jsonflow.operators.schema_changes import FACTS_SCHEMA, SENDER, changes_by_hour, schema_facts
from jsonflow.operators.schema_inference import repeated_keys_allowed
from jsonflow.session import path_exists
from jsonflow.streaming.runner import read_changelog, start, write_changelog


def watch_layouts(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the facts that tell each sender's layout (see :mod:`jsonflow.operators.schema_changes`) at
    ``path``. Each micro-batch adds only what no earlier one knew, or knew from a later landing; a replay
    replaces its own rows. So the table stays as small as the layouts, however much lands."""

    def each(batch: DataFrame, batch_id: int) -> None:
        facts, spark = schema_facts(batch), batch.sparkSession
        if path_exists(spark, path):
            known = read_changelog(spark, path, FACTS_SCHEMA).where(F.col("batch_id") < batch_id)
            known = known.groupBy(*SENDER, "path", "kind").agg(F.min(F.struct("landed_at", "file_id")).alias("known"))
            facts = facts.join(known, [*SENDER, "path", "kind"], "left").where("known is null or struct(landed_at, file_id) < known").drop("known")
        with repeated_keys_allowed(spark):
            write_changelog(facts.select(*FACTS_SCHEMA.names), batch_id, path)

    return start(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def layout_changes(spark: SparkSession, path: str) -> DataFrame:
    """The changes of layout per sender and hour that :func:`watch_layouts` has seen so far. They are those of
    the landings in landing order, whatever the order in which they were read and batched."""
    return changes_by_hour(read_changelog(spark, path, FACTS_SCHEMA))
