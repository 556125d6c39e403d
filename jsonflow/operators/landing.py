"""Operators over the landing area: repeated lines, redelivered and late files, per-file and
per-producer corrupt rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonflow.functions.text import is_blank_text

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def duplicate_line_groups(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Line texts occurring in two or more lines (blank lines left out): occurrences, distinct
    files and the smallest line_id.

    Counted in two partial aggregations, (text, file) then text, instead of a distinct count,
    so a text repeated a million times is collapsed inside each task before the shuffle.
    """
    per_file = (
        lines.where(~is_blank_text(F.col(value_col)))
        .groupBy(value_col, "file_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
    )
    return (
        per_file.groupBy(value_col)
        .agg(
            F.sum("n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).cast("bigint").alias("n_files"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .where(F.col("n_lines") >= 2)
    )


def late_files(landings: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Landings more than ``max_delay_seconds`` after writing ('late') or before it ('skewed')."""
    lateness = seconds_between(F.col("landed_at"), F.col("written_at"))
    return (
        landings.where(F.col("written_at").isNotNull())
        .select("file_id", "producer", "written_at", "landed_at", lateness.alias("lateness_seconds"))
        .withColumn(
            "kind",
            F.when(F.col("lateness_seconds") > F.lit(max_delay_seconds), F.lit("late")).when(
                F.col("lateness_seconds") < 0, F.lit("skewed")
            ),
        )
        .where(F.col("kind").isNotNull())
    )


def redelivered_files(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Landings that repeat an earlier landing's path, with the delay and a content check.

    Landings of a path are ordered by landed_at then file_id; the first is the original. Content
    matches when both files hold the same text at every line_no (two empty files match). The
    check is an exact full outer join of the two files' lines on (redelivery, line_no), done
    only for the lines of redelivered files and their originals.
    """
    w = Window.partitionBy("path").orderBy("landed_at", "file_id")
    ranked = landings.select("file_id", "path", "landed_at").withColumn("_rank", F.row_number().over(w))
    originals = ranked.where(F.col("_rank") == 1).select(
        "path", F.col("file_id").alias("first_file_id"), F.col("landed_at").alias("first_landed_at")
    )
    pairs = ranked.where(F.col("_rank") > 1).join(originals, "path").select(
        "file_id",
        "path",
        "first_file_id",
        seconds_between(F.col("landed_at"), F.col("first_landed_at")).alias("delay_seconds"),
    )
    line_cols = lines.select("file_id", "line_no", "value")
    later = line_cols.join(pairs.select("file_id"), "file_id").select(
        F.col("file_id").alias("redelivery"), "line_no", F.col("value").alias("later_value")
    )
    original = line_cols.withColumnRenamed("file_id", "first_file_id").join(
        pairs.select(F.col("file_id").alias("redelivery"), "first_file_id"), "first_file_id"
    ).select("redelivery", "line_no", F.col("value").alias("first_value"))
    diffs = (
        later.join(original, ["redelivery", "line_no"], "full_outer")
        .where(~F.col("later_value").eqNullSafe(F.col("first_value")))
        .groupBy("redelivery")
        .agg(F.count(F.lit(1)).alias("n_diff"))
    )
    return pairs.join(diffs, pairs.file_id == diffs.redelivery, "left").select(
        "file_id", "path", "first_file_id", "delay_seconds", F.col("n_diff").isNull().alias("same_content")
    )


def rows_per_file(parsed: DataFrame, corrupt_col: str = "_corrupt_record") -> DataFrame:
    """Parsed rows and corrupt rows per file_id, aggregated before any join with the landings."""
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.col(corrupt_col)).alias("n_corrupt")
    )


def corrupt_rate_by_file(landings: DataFrame, lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per landing: lines, parsed rows, corrupt rows and the corrupt rate (NULL with no rows)."""
    n_lines = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    per_file = rows_per_file(parsed)
    return (
        landings.select("file_id", "producer", "landed_at")
        .join(n_lines, "file_id", "left")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "producer",
            "landed_at",
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_corrupt", F.lit(0)).cast("bigint").alias("n_corrupt"),
        )
        .withColumn("corrupt_rate", F.when(F.col("n_rows") > 0, F.col("n_corrupt") / F.col("n_rows")))
    )


def corrupt_rate_by_producer_day(landings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per producer and UTC landing day: parsed rows, corrupt rows and their rate.

    Rows are first counted per file, so the join with the landings moves one row per file.
    """
    per_file = rows_per_file(parsed)
    return (
        per_file.join(landings.select("file_id", "producer", "landed_at"), "file_id")
        .groupBy("producer", utc_day(F.col("landed_at")).alias("day"))
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_corrupt").cast("bigint").alias("n_corrupt"))
        .where(F.col("n_rows") > 0)
        .withColumn("corrupt_rate", F.col("n_corrupt") / F.col("n_rows"))
    )


def file_corrupt_anomalies(per_file: DataFrame, z_threshold: float = 3.0, min_rows: int = 5, prior_rows: float = 30.0) -> DataFrame:
    """Flag files whose corrupt share is abnormal for their producer.

    ``per_file`` has file_id, producer, n_rows and n_corrupt. A producer's normal rate is learned
    from its other files (leave-one-out, so a bad file does not raise its own baseline), smoothed
    toward the overall rate with the weight of ``prior_rows`` rows so that a producer with little
    history is not judged on a handful of rows. Under that rate a file's corrupt count is
    binomial; ``z_score`` is its standardised excess. Files with at least ``min_rows`` rows and
    ``|z| >= z_threshold`` are flagged 'high' or 'low'. Producer totals are a partial
    aggregation joined back as one row per producer; the overall rate is a scalar subquery over
    them, in the same plan.
    """
    totals = per_file.groupBy("producer").agg(F.sum("n_rows").alias("_p_rows"), F.sum("n_corrupt").alias("_p_corrupt"))
    overall_rate = totals.agg(F.coalesce(F.try_divide(F.sum("_p_corrupt"), F.sum("_p_rows")), F.lit(0.0))).scalar()
    rest_rows = F.col("_p_rows") - F.col("n_rows")
    rest_corrupt = F.col("_p_corrupt") - F.col("n_corrupt")
    baseline = (rest_corrupt + F.lit(prior_rows) * overall_rate) / (rest_rows + F.lit(prior_rows))
    expected = F.col("n_rows") * F.col("baseline_rate")
    spread = F.sqrt(F.col("n_rows") * F.col("baseline_rate") * (1 - F.col("baseline_rate")))
    scored = (
        per_file.join(totals, "producer")
        .withColumn("baseline_rate", baseline)
        .withColumn("expected_corrupt", expected)
        .withColumn("z_score", F.when(spread > 0, (F.col("n_corrupt") - expected) / spread).otherwise(F.lit(0.0)))
        .drop("_p_rows", "_p_corrupt")
    )
    flag = (
        F.when((F.col("n_rows") >= min_rows) & (F.col("z_score") >= z_threshold), F.lit("high"))
        .when((F.col("n_rows") >= min_rows) & (F.col("z_score") <= -z_threshold), F.lit("low"))
    )
    return scored.withColumn("anomaly", flag).withColumn("is_anomaly", flag.isNotNull())


def landing_delay_profile(landings: DataFrame, max_delay_seconds: float = 3600.0, accuracy: int = 10000) -> DataFrame:
    """Per producer and feed: landings with a writing time, how many were late or clock-skewed,
    and approximate p50/p90/p99 and the maximum of the landing delay in seconds.

    The delay distribution is what a stream's watermark has to cover; quantile sketches merge
    map-side, so a producer with most of the landings is summarised in every task first.
    """
    delay = seconds_between(F.col("landed_at"), F.col("written_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        landings.where(F.col("written_at").isNotNull())
        .groupBy("producer", "feed")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_landings"),
            F.count(F.when(delay > F.lit(max_delay_seconds), 1)).cast("bigint").alias("n_late"),
            F.count(F.when(delay < 0, 1)).cast("bigint").alias("n_skewed"),
            q.alias("_q"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .select(
            "producer", "feed", "n_landings", "n_late", "n_skewed",
            F.col("_q")[0].alias("p50_delay_seconds"),
            F.col("_q")[1].alias("p90_delay_seconds"),
            F.col("_q")[2].alias("p99_delay_seconds"),
            "max_delay_seconds",
        )
    )
