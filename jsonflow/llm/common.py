"""What the operators share: reading tables, storing intermediate results, bounded samples."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jsonflow.session import new_work_dir
from jsonflow.sources.tables import read_table

Batches = Iterator[pa.RecordBatch]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document."""
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written as Parquet to the shared work folder and read back.

    Like a checkpoint it cuts the lineage and survives lost executors; unlike one it is columnar
    and compressed, so later passes read only what they need.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str | StructType, rows: int = 2000) -> DataFrame:
    """``df`` with ``step`` applied to Arrow batches of up to ``rows`` rows; ``step`` returns the new columns
    by name. Columns of the batch may be returned as they are. Fewer rows at once take less memory, which
    Python workers then keep for as long as Spark reuses them."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, rows):
                columns = step(whole.slice(at, rows))
                columns = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, arrow.names)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, fields)


def rows_of(batches: Batches) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_rows(df: DataFrame, step: Callable[[Batches], Iterable[tuple]], schema: str, size: int = 2000) -> DataFrame:
    """The rows that ``step`` makes of each partition's batches, sent back in batches of up to ``size``."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        rows = iter(step(batches))
        while block := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), arrow)], schema=arrow)

    return df.mapInArrow(run, fields)


def bounded_sample(labelled: DataFrame, texts: DataFrame, size: int) -> list:
    """At most about ``size`` rows of ``labelled`` with their text, as rows on the driver.

    ``labelled`` has ``doc_id`` and other small columns. Rows are taken in the order of a hash of
    their id, so the choice is even over the table and the same on every run. Only ids are sorted;
    texts are read for the chosen rows alone.
    """
    ranked = labelled.withColumn("_rank", F.xxhash64("doc_id")).where(F.col("doc_id").isNotNull())
    chosen = ranked.orderBy("_rank", "doc_id").limit(size).drop("_rank")
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()


def on_workers(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function that gives tasks a broadcast ``value``, such as a model, also where workers lack this
    package: the value is sent with the code of its classes. A task unpacks it once and lets go of it."""
    sent, unpacked = spark.sparkContext.broadcast(cloudpickle.dumps(value)), []

    def get() -> object:
        if not unpacked:
            unpacked.append(cloudpickle.loads(sent.value))
        return unpacked[0]

    return get


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def worker_store(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, which Spark reuses between tasks."""
    module = sys.modules.setdefault("_jsonflow_worker_store", types.ModuleType("_jsonflow_worker_store"))
    return module.__dict__.setdefault(name, {})
