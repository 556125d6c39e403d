"""The stored valid person table and the quarantine, written idempotently per batch.

Both are Parquet directories written with dynamic partition overwrite, keyed by batch id, so
replaying a batch (after a crash, or because a micro-batch callback runs at least once)
replaces exactly what that batch wrote before and nothing else.

The valid table is partitioned by dob. The directory value ``dob_partition`` is the dob itself, marked where
a directory can't hold it as it is (see :func:`partition_value`), so that reads compute ``dob`` from it and
any filter on ``dob``, also in SQL, opens only the directories that match. Long values are stored under a
digest; they are read from the data column instead.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.schemas import CORRUPT_COL, PERSON_SCHEMA
from jsonflow.session import held_setting, path_exists

DOB_PARTITION = "dob_partition"
BATCH_ID = "batch_id"
ROW_KEYS = [T.StructField("line_id", T.LongType()), T.StructField("elem", T.IntegerType())]
#: What names a record read straight from text files: its file, its line and its place in the line.
FILE_KEYS = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("elem", T.IntegerType())]
#: Directory names hold at most 255 bytes, and escaping can triple a value: longer values are
#: stored under a digest.
MAX_PARTITION_BYTES = 64


#: What Spark names the directory of NULL.
NULL_DIRECTORY = "__HIVE_DEFAULT_PARTITION__"
MARK, DIGEST_MARK = "~", "~#"


def partition_value(value: F.Column) -> F.Column:
    """The directory value for a string of any length. Values that directories can't tell from NULL, and
    those that start with the mark, get a mark in front; long ones are replaced by a marked digest."""
    marked = (value == "") | (value == NULL_DIRECTORY) | value.startswith(MARK)
    short = F.when(marked, F.concat(F.lit(MARK), value)).otherwise(value)
    return F.when(F.octet_length(value) <= MAX_PARTITION_BYTES, short).when(value.isNotNull(), F.concat(F.lit(DIGEST_MARK), F.sha2(value, 256)))


def with_dob_from_partition(rows: DataFrame) -> DataFrame:
    """``rows`` of the stored table with ``dob`` taken from the directory value, but for long dobs."""
    partition = F.col(DOB_PARTITION)
    is_digest = F.coalesce(partition.startswith(DIGEST_MARK), F.lit(False))
    dob = F.when(partition.startswith(MARK), F.substring(partition, 2, MAX_PARTITION_BYTES)).otherwise(partition)
    return rows.where(~is_digest).withColumn("dob", dob).unionByName(rows.where(is_digest))


#: Shuffle partitions of a one-time write, before adaptive execution merges small ones. A partition that has
#: to be split costs each of its values more files; with so many, hardly any but those of large values is.
FINE_PARTITIONS = 2000


def gathered(df: DataFrame, column: str, max_partitions: int | None = None) -> DataFrame:
    """Gather each partition value's rows into few tasks, so that it is written as few files.

    The rows are shuffled by value; adaptive execution then merges small partitions and splits large
    ones, so a value with a large share of the rows (a placeholder dob, say) is written by several tasks.
    """
    return df.hint("rebalance", *([max_partitions] if max_partitions else []), column)


def write_valid(
    valid: DataFrame,
    path: str,
    batch_id: int,
    record_schema: T.StructType = PERSON_SCHEMA,
    dob_col: str = "dob",
    max_partitions: int | None = None,
    per_batch: bool = True,
    keys: list[T.StructField] = ROW_KEYS,
) -> None:
    """Store a batch's valid rows (row keys and record fields) partitioned by dob.

    With ``per_batch`` (streaming) each dob directory holds one sub-directory per batch, replaced
    as a unit when the batch is replayed. Without it (a one-shot build) the table is written once,
    partitioned by dob alone, into a path that must not exist yet.
    """
    cols = [f.name for f in keys] + record_schema.fieldNames()
    if not per_batch:
        max_partitions = max_partitions or FINE_PARTITIONS
    staged = gathered(valid.select(*cols).withColumn(DOB_PARTITION, partition_value(F.col(dob_col))), DOB_PARTITION, max_partitions)
    if per_batch:
        (
            staged.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DOB_PARTITION, BATCH_ID)
            .parquet(path)
        )
    else:
        staged.write.mode("errorifexists").partitionBy(DOB_PARTITION).parquet(path)


def append_valid(rows: DataFrame, path: str, record_schema: T.StructType) -> None:
    """Add rows to a table that :func:`write_valid` built at once (without batches), in new files."""
    cols = [f.name for f in ROW_KEYS] + record_schema.fieldNames()
    staged = rows.select(*cols).withColumn(DOB_PARTITION, partition_value(F.col("dob")))
    gathered(staged, DOB_PARTITION, FINE_PARTITIONS).write.mode("append").partitionBy(DOB_PARTITION).parquet(path)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def grouped_listing(spark: SparkSession):
    """List a many-partition table with a few directories per listing task.

    The file index is built inside ``spark.read...parquet()``, with one listing task per
    directory by default; a table partitioned by a date has tens of thousands of directories, so
    the listing job is capped at a few tasks per core for the duration of the read call.
    """
    with held_setting(spark, LISTING_PARALLELISM, str(max(8, 4 * spark.sparkContext.defaultParallelism))):
        yield


def stored_schema(record_schema: T.StructType = PERSON_SCHEMA, keys: list[T.StructField] = ROW_KEYS) -> T.StructType:
    return T.StructType(
        keys + list(record_schema.fields) + [T.StructField(DOB_PARTITION, T.StringType()), T.StructField(BATCH_ID, T.LongType())]
    )


def read_valid(spark: SparkSession, path: str, record_schema: T.StructType = PERSON_SCHEMA, dobs: list[str] | None = None, keys: list[T.StructField] = ROW_KEYS) -> DataFrame:
    """The stored valid table under the declared schema: row keys then record fields in declared
    order, dob as the original string (NULL kept). Filters on dob open only the directories that match;
    ``dobs`` is such a filter. An absent table reads as empty."""
    cols = [f.name for f in keys] + record_schema.fieldNames()
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(keys + list(record_schema.fields)))
    with grouped_listing(spark):
        rows = with_dob_from_partition(spark.read.schema(stored_schema(record_schema, keys)).parquet(path))
    if dobs is not None:
        rows = rows.where(F.col("dob").isin(dobs))
    return rows.select(*cols)


def write_quarantine(corrupt: DataFrame, path: str, batch_id: int, corrupt_col: str = CORRUPT_COL, keys: list[T.StructField] = ROW_KEYS) -> None:
    """Store a batch's corrupt rows (row keys and raw text) in Parquet partitioned by batch id."""
    (
        corrupt.select(*[f.name for f in keys], F.col(corrupt_col).alias(CORRUPT_COL))
        .withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str, keys: list[T.StructField] = ROW_KEYS) -> DataFrame:
    """The stored corrupt rows: row keys, batch id and raw text. An absent quarantine reads as empty."""
    schema = T.StructType(keys + [T.StructField(CORRUPT_COL, T.StringType()), T.StructField(BATCH_ID, T.LongType())])
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.select(*[f.name for f in keys], BATCH_ID, CORRUPT_COL)


JSON_QUARANTINE_SCHEMA = T.StructType(ROW_KEYS + [T.StructField("raw_line", T.StringType()), T.StructField(BATCH_ID, T.LongType())])
#: Error column name used when reading a JSON quarantine back: the stored text must never be
#: taken for the reader's own error column.
JSON_READBACK_ERROR = "_quarantine_read_error"


def write_quarantine_json(corrupt: DataFrame, path: str, batch_id: int, corrupt_col: str = CORRUPT_COL) -> None:
    """Store a batch's corrupt rows as JSON lines (line_id, elem, raw_line) per batch id."""
    (
        corrupt.select("line_id", "elem", F.col(corrupt_col).alias("raw_line"))
        .withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .json(path)
    )


def read_quarantine_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON quarantine read back with the raw text intact."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], JSON_QUARANTINE_SCHEMA).select("line_id", "elem", BATCH_ID, "raw_line")
    return (
        spark.read.schema(JSON_QUARANTINE_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", JSON_READBACK_ERROR)
        .option("lineSep", "\n")
        .json(path)
        .select("line_id", "elem", BATCH_ID, "raw_line")
    )
