"""Stateful streaming jobs: running totals, event-time windows, bounded dedup and first
appearances.

Each job keeps its state in the query checkpoint, so a restart continues where the last
committed micro-batch ended. Results go to a changelog (rows emitted per batch, keyed by batch
id) from which the current table is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from jsonflow.functions.schemas import CORRUPT_COL
from jsonflow.session import path_exists
from jsonflow.streaming.runner import read_changelog, start, write_changelog

RUNNING_TOTALS_SCHEMA = T.StructType(
    [T.StructField("producer", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("n_corrupt", T.LongType())]
)

#: Partitions of a state with one row per producer.
TOTALS_PARTITIONS = 4


def running_totals_by_producer(parsed: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parsed and corrupt rows per producer, the whole table re-emitted after each micro-batch.

    A streaming aggregation with map-side partial counts; its state (one row per producer) lives
    in the checkpoint.
    """
    totals = parsed.groupBy("producer").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count(F.col(CORRUPT_COL)).cast("bigint").alias("n_corrupt")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(lambda b, i: write_changelog(b, i, changelog_path))
    return start(writer, checkpoint, available_now, state_partitions=TOTALS_PARTITIONS)


WINDOW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_valid", T.LongType()),
        T.StructField("n_corrupt", T.LongType()),
    ]
)


def windowed_route_counts(
    lines: DataFrame,
    schema: T.StructType,
    out_path: str,
    checkpoint: str,
    event_col: str = "written_at",
    window: str = "1 hour",
    delay_hours: float = 2.0,
    available_now: bool = True,
) -> StreamingQuery:
    """Valid and corrupt rows per tumbling event-time window of a landing stream, leaving out
    landings more than ``delay_hours`` behind the largest event time of the landings read before
    them.

    Lateness is judged landing by landing, however many landings a micro-batch holds: the batch's
    landings (at most the source's files per trigger) are ordered by file_id and compared with
    the running maximum of the earlier ones and with the watermark carried from earlier batches.
    Each batch then stores only count increments per window and its new maximum, both keyed by
    batch id, so there is no per-window state to keep and a replayed batch replaces its own
    entries; the carried maximum survives restarts in the same folder and is kept in memory
    between consecutive batches of one run, so a batch reads no earlier marks.
    """
    from pyspark.sql import Window

    from jsonflow.functions.records import parse_lines

    increments, marks = f"{out_path}/increments", f"{out_path}/watermarks"
    delay_micros = int(delay_hours * MICROS_PER_HOUR)

    carried: dict[str, object] = {}

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            route_counts(batch, batch_id)
        finally:
            batch.unpersist()

    def route_counts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if carried.get("batch") == batch_id - 1:
            prior = carried["max"]
        else:
            # first batch of this run, or a replay: recover the watermark from the stored marks
            prior = None
            if path_exists(spark, marks):
                prior = spark.read.parquet(marks).where(F.col("batch_id") < batch_id).agg(F.max("max_event").alias("m")).first().m
        landings = batch.where(F.col(event_col).isNotNull()).groupBy("file_id").agg(F.max(event_col).alias("t"))
        earlier = Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
        latest_before = F.greatest(F.max("t").over(earlier), F.lit(prior).cast("timestamp"))
        late = F.unix_micros(F.col("t")) < F.unix_micros(latest_before) - F.lit(delay_micros)
        on_time = landings.withColumn("_late", F.coalesce(late, F.lit(False))).where(~F.col("_late")).select("file_id")
        rows = parse_lines(batch.join(F.broadcast(on_time), "file_id"), schema, keep=[event_col])
        counts = rows.groupBy(F.window(event_col, window).alias("w")).agg(
            F.count(F.when(F.col(CORRUPT_COL).isNull(), 1)).cast("bigint").alias("n_valid"),
            F.count(F.col(CORRUPT_COL)).cast("bigint").alias("n_corrupt"),
        )
        write_changelog(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_valid", "n_corrupt"), batch_id, increments)
        mark = landings.agg(F.max("t").alias("max_event")).select(F.greatest("max_event", F.lit(prior).cast("timestamp")).alias("max_event"))
        write_changelog(mark, batch_id, marks)
        carried.update(batch=batch_id, max=mark.first().max_event)

    return start(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def window_totals(spark, out_path: str) -> DataFrame:
    """Current counts per window: the sum of all stored increments."""
    if not path_exists(spark, f"{out_path}/increments"):
        return spark.createDataFrame([], WINDOW_COUNTS_SCHEMA)
    return (
        read_changelog(spark, f"{out_path}/increments", WINDOW_COUNTS_SCHEMA)
        .groupBy("window_start", "window_end")
        .agg(F.sum("n_valid").cast("bigint").alias("n_valid"), F.sum("n_corrupt").cast("bigint").alias("n_corrupt"))
        .where((F.col("n_valid") + F.col("n_corrupt")) > 0)
    )


MICROS_PER_HOUR = 3_600_000_000


def first_of_each(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """The first row by ``order`` for each combination of ``by`` among rows that a task reads together.

    Put before a shuffle to one task per key, it keeps a key that a large share of the rows has, such as a
    placeholder person, from moving and gathering more than a few rows of each file.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.select(list(dict.fromkeys([*by, *order]))).to_pandas().sort_values(order, kind="stable").drop_duplicates(by)
            yield batch.take(pa.array(first.index.sort_values(), pa.int64()))

    return rows.mapInArrow(thin, rows.schema)


#: Groups that people are dealt over. A stream's checkpoint holds their state, so the number can't change later.
PERSON_GROUPS = 1000
PERSON_DIGITS = 32


def dedup_within_watermark(
    valid: DataFrame,
    changelog_path: str,
    checkpoint: str,
    keys: tuple[str, ...] = ("name", "dob"),
    event_col: str = "written_at",
    order: tuple[str, ...] = ("file_id", "line_no", "elem"),
    within_hours: int = 24,
    landed_col: str = "landed_at",
    longest_delay_hours: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a row unless an earlier kept row with the same key has an event time at most
    ``within_hours`` before or after its own; rows are taken in ``order``.

    State is the event times of each key's kept rows. A file may land any time after it was written,
    so a kept time can be dropped only where the feed promises a ``longest_delay_hours`` between
    writing and landing. The watermark is then on the landing time, which rises from file to file,
    so that no late file's rows are left out. Without such a promise every kept time stays in state.
    Keys are hashed across tasks and taken in ``PERSON_GROUPS`` groups, each with one state, as a call of
    Python for every person would take far longer than the comparison. Of rows with the same key and event
    time only the first can be kept, so the others are dropped before they move.
    """
    within = within_hours * MICROS_PER_HOUR
    needed = None if longest_delay_hours is None else within + longest_delay_hours * MICROS_PER_HOUR
    carry = [c for c in valid.columns if c not in keys and c != "appointments"]
    staged = (
        valid.where(F.col(event_col).isNotNull())
        .withColumn("appointments_json", F.to_json("appointments"))
        .withColumn("_event_us", F.unix_micros(F.col(event_col)))
        .drop("appointments")
    )
    thinned = first_of_each(staged, [*keys, "_event_us"], list(order))
    # Absent values are left out of the text, so NULL equals only NULL.
    grouped = thinned.withColumn("_person", F.md5(F.to_json(F.struct(*keys)))).withColumn("_group", F.pmod(F.xxhash64("_person"), F.lit(PERSON_GROUPS)))
    in_fields = {f.name: f.dataType for f in staged.schema.fields}
    out_cols = list(keys) + carry + ["appointments_json"]
    out_schema = T.StructType([T.StructField(c, in_fields[c]) for c in out_cols])
    # One entry for each kept row: its person's digest, all in one text, and its event time.
    state_schema = T.StructType([T.StructField("people", T.StringType()), T.StructField("kept", T.ArrayType(T.LongType()))])

    def keep_rows(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        people, times = state.get if state.exists else ("", [])
        kept: dict[str, list[int]] = {}
        for i, t in enumerate(times):
            kept.setdefault(people[i * PERSON_DIGITS : (i + 1) * PERSON_DIGITS], []).append(t)
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(list(order), kind="stable")
        keep_mask = []
        for person, t in zip(rows["_person"].tolist(), rows["_event_us"].astype("int64").tolist()):
            before = kept.setdefault(person, [])
            keep_mask.append(not any(abs(t - k) <= within for k in before))
            if keep_mask[-1]:
                before.append(t)
        oldest = None if needed is None else state.getCurrentWatermarkMs() * 1000 - needed
        left = [(person, t) for person, of_person in kept.items() for t in of_person if oldest is None or t >= oldest]
        if left:
            state.update(("".join(person for person, _ in left), [t for _, t in left]))
            if needed is not None:
                state.setTimeoutTimestamp(max((max(t for _, t in left) + needed) // 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()
        out = rows[keep_mask]
        if len(out):
            yield out[out_cols]

    deduped = (
        (grouped if needed is None else grouped.withWatermark(landed_col, "1 hour"))
        .groupBy("_group")
        .applyInPandasWithState(keep_rows, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout if needed is None else GroupStateTimeout.EventTimeTimeout)
        .withColumn("appointments", F.from_json("appointments_json", "array<struct<name:string>>"))
        .drop("appointments_json")
    )
    writer = deduped.writeStream.outputMode("append").foreachBatch(lambda b, i: write_changelog(b, i, changelog_path))
    return start(writer, checkpoint, available_now)


FIRST_SEEN_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("dob", T.StringType()), T.StructField("hour", T.TimestampType())]
)


def first_appearances(
    valid: DataFrame,
    changelog_path: str,
    checkpoint: str,
    keys: tuple[str, ...] = ("name", "dob"),
    order: tuple[str, ...] = ("file_id", "line_no", "elem"),
    time_col: str = "landed_at",
    available_now: bool = True,
) -> StreamingQuery:
    """Emit each key once, when first seen: the UTC hour of its earliest row by ``order``.

    A streaming aggregation with map-side partial minimums keeps the seen keys in the checkpoint, so a
    restart never reports a key twice. Its state grows with the number of distinct keys, as the question
    requires. Each micro-batch has one timestamp, also when replayed: a key is new if all its rows have the
    same one.
    """
    seen = valid.withColumn("_read_at", F.current_timestamp()).groupBy(*keys).agg(
        F.min(F.struct(*order, F.col(time_col).alias("_time"))).alias("_first"), F.min("_read_at").alias("_since"), F.max("_read_at").alias("_until")
    )
    hour = F.floor(F.unix_micros("_first._time") / MICROS_PER_HOUR) * MICROS_PER_HOUR
    firsts = seen.where(F.col("_since") == F.col("_until")).select(*keys, F.timestamp_micros(hour).alias("hour"))
    writer = firsts.writeStream.outputMode("update").foreachBatch(lambda b, i: write_changelog(b, i, changelog_path))
    return start(writer, checkpoint, available_now)


def stream_distinct_records(valid: DataFrame, changelog_path: str, checkpoint: str, columns: list[str], available_now: bool = True) -> StreamingQuery:
    """Emit each distinct combination of ``columns`` once across the whole stream.

    Streaming ``dropDuplicates`` keeps every combination seen in state; use
    :func:`dedup_within_watermark` when an event time can bound it.
    """
    distinct = valid.select(*columns).dropDuplicates(columns)
    writer = distinct.writeStream.outputMode("append").foreachBatch(lambda b, i: write_changelog(b, i, changelog_path))
    return start(writer, checkpoint, available_now)


def running_corrupt_count(parsed: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The running number of corrupt records, re-emitted after each micro-batch."""
    total = parsed.agg(F.count(F.col(CORRUPT_COL)).cast("bigint").alias("n_corrupt"))
    writer = total.writeStream.outputMode("complete").foreachBatch(lambda b, i: write_changelog(b, i, changelog_path))
    return start(writer, checkpoint, available_now)
