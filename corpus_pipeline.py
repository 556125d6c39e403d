"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before it kept. All but the last return the columns of
the documents table. Null and empty texts pass through the middle stages unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.benchmark_index import remove_benchmark_phrases
from jsonflow.llm.common import spare_name, stored
from jsonflow.llm.language import keep_known_languages, train_language_model
from jsonflow.llm.ngram_join import link_near_duplicates
from jsonflow.llm.packing import pack_documents
from jsonflow.llm.personal_data import mask_personal_data
from jsonflow.llm.tokens import tokenizer_path
from jsonflow.sources.tables import read_table


def _with_text_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in; texts without a letter go too."""
    return keep_known_languages(docs, train_language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, whatever their ids: rows are told apart by their place
    in the stored table ``docs``, so that copies without an id, or with the same one, go too."""
    place = spare_name(docs, "place")
    rows = docs.withColumn(place, F.monotonically_increasing_id())
    copies = link_near_duplicates(rows.select(F.col(place).alias("doc_id"), "text")).where("component_id != doc_id")
    return rows.join(copies.select(F.col("doc_id").alias(place)), place, "left_anti").select(*docs.columns)


def cut_benchmark_phrases(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that repeat benchmark texts."""
    return _with_text_length(remove_benchmark_phrases(docs, read_table(spark, sf_dir, "benchmark")))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text_length(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language identification", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_phrases),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
