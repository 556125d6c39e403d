"""Per-producer quality measures: undeclared keys and the producer scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.multi import parse_lines_by_feed
from jsonflow.functions.records import record_keys, starts_line
from jsonflow.functions.schemas import CORRUPT_COL
from jsonflow.functions.text import is_blank_text


def undeclared_keys(parsed: DataFrame, declared: list[str], record_col: str = "record") -> DataFrame:
    """Per undeclared top-level key: objects holding it and distinct producers sending it.

    Only records that read as JSON objects count (valid and wrongly shaped alike); a key repeated
    within one object counts once. Counted per (key, producer) first, then per key, both with
    map-side partial aggregation.
    """
    keys = record_keys(F.col(record_col))
    declared_arr = F.array(*[F.lit(d) for d in declared])
    exploded = parsed.select("producer", F.explode(F.filter(keys, lambda k: ~F.array_contains(declared_arr, k))).alias("key_name"))
    per_producer = exploded.groupBy("key_name", "producer").agg(F.count(F.lit(1)).alias("n"))
    return per_producer.groupBy("key_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_producers")
    )


def producer_scorecard(lines: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per (producer, feed) with lines: line, row, corrupt, incomplete, undeclared-key and
    repeated-line counts and the corrupt rate.

    ``schemas`` has the record schema of each feed. All counts come from one pass: rows are first
    counted per distinct line text, which also tells which lines a producer sent before. Texts are
    grouped by digest and length, so that long lines stay out of the shuffle, and every task counts
    its own rows first, so that a text sent a million times moves as one row per task.
    """
    text = F.when(~is_blank_text(F.col("value")), F.struct(F.sha2("value", 256), F.length("value")))
    parsed = parse_lines_by_feed(lines.withColumn("text", text), schemas, keep=["producer", "feed", "line_id", "text"], keep_record=True, keep_empty=True)
    declared = F.lit(None).cast("array<string>")
    for feed, schema in schemas.items():
        declared = F.when(F.col("feed") == feed, F.array(*[F.lit(n) for n in schema.fieldNames()])).otherwise(declared)
    has_undeclared = F.exists(record_keys(F.col("record")), lambda k: ~F.array_contains(declared, k))
    incomplete = F.col("elem").isNotNull() & F.col(CORRUPT_COL).isNull() & (F.col("name").isNull() | F.col("dob").isNull())
    counts = ["n_lines", "n_rows", "n_corrupt", "n_incomplete", "n_undeclared"]
    per_text = parsed.groupBy("producer", "text", "feed").agg(
        F.count(F.when(starts_line(), 1)).alias("n_lines"),
        F.count("elem").alias("n_rows"),
        F.count(CORRUPT_COL).alias("n_corrupt"),
        F.count(F.when(incomplete, 1)).alias("n_incomplete"),
        F.count(F.when(has_undeclared, 1)).alias("n_undeclared"),
        F.min("line_id").alias("first_line"),
    )
    first_of_all = F.min("first_line").over(Window.partitionBy("producer", "text"))
    repeats = F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - (F.col("first_line") == first_of_all).cast("int"))
    return (
        per_text.withColumn("n_repeat_lines", repeats)
        .groupBy("producer", "feed")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in [*counts, "n_repeat_lines"]])
        .withColumn("corrupt_rate", F.when(F.col("n_rows") > 0, F.col("n_corrupt") / F.col("n_rows")))
    )


def key_spelling_suggestions(undeclared: DataFrame, declared: list[str], max_distance: int = 1) -> DataFrame:
    """For undeclared keys (with ``n_rows`` and ``n_producers``), the declared field each most likely
    means: the same name in another case ('case'), or a name at most ``max_distance`` edits away
    ('spelling'). Keys matching no field are left out.

    The declared names are a short literal list compared per key with built-in string functions,
    so no join is needed and the work is one projection over the (already aggregated) keys.
    """
    names = F.array(*[F.lit(d) for d in declared])
    key = F.col("key_name")
    by_case = F.filter(names, lambda d: F.lower(d) == F.lower(key))
    by_spelling = F.filter(names, lambda d: F.levenshtein(F.lower(d), F.lower(key)) <= max_distance)
    return (
        undeclared.select(
            "key_name",
            F.when(F.size(by_case) > 0, by_case[0]).otherwise(F.array_min(by_spelling)).alias("suggested_field"),
            F.when(F.size(by_case) > 0, F.lit("case")).when(F.size(by_spelling) > 0, F.lit("spelling")).alias("match"),
            "n_rows",
            "n_producers",
        )
        .where(F.col("match").isNotNull())
    )


def mapping_coverage(parsed: DataFrame, required: list[str], declared: list[str], record_col: str = "record", max_distance: int = 1) -> DataFrame:
    """Per producer: valid records missing a required field, and how many of them carry every
    missing field under an undeclared key, in another case or at most ``max_distance`` edits away
    (``Name``, ``nme``), with a non-NULL value.

    Each record's own key/value map is searched with built-in higher-order functions, then the
    per-producer counts are one partial aggregation.
    """
    kv = F.from_json(F.col(record_col), "map<string,string>")
    valid = parsed.where(F.col(CORRUPT_COL).isNull())
    missing_any = None
    recoverable = None
    for field in required:
        absent = F.col(field).isNull()
        alias_present = F.exists(
            F.map_keys(kv),
            lambda k: ~k.isin(declared) & (F.levenshtein(F.lower(k), F.lit(field)) <= max_distance) & kv[k].isNotNull(),
        )
        fixed = ~absent | F.coalesce(alias_present, F.lit(False))
        missing_any = absent if missing_any is None else (missing_any | absent)
        recoverable = fixed if recoverable is None else (recoverable & fixed)
    return (
        valid.groupBy("producer")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_valid"),
            F.count(F.when(missing_any, 1)).cast("bigint").alias("n_incomplete"),
            F.count(F.when(missing_any & recoverable, 1)).cast("bigint").alias("n_recoverable"),
        )
        .withColumn("recoverable_share", F.when(F.col("n_incomplete") > 0, F.col("n_recoverable") / F.col("n_incomplete")))
    )
