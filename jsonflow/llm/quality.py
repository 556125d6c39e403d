"""Text quality by votes of the nearest labelled documents.

Quality shows in form rather than in topic, so the terms of a document are n-grams of its letter
shapes (capital, small, digit, punctuation), whether words repeat at once, and its length. Latent
semantic analysis of labelled documents turns these into short vectors. Every document is compared
with all labelled vectors, in blocks, and their labels vote, weighted by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import bounded_sample, documents, map_batches, on_workers
from jsonflow.llm.ngrams import hashed_ngrams, inverse_document_frequency, term_counts, unit_rows
from jsonflow.sources.tables import read_table

SHAPES = 4096
REPEATED, LENGTHS = SHAPES, SHAPES + 1
SIZE = SHAPES + 64
#: Letters outside ASCII count as small ones.
SHAPE = bytes(97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))


def form_terms(text: str) -> np.ndarray:
    """The terms of a text, each as often as it occurs."""
    data = (text or "").encode()
    words = data.split()
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    length = np.full(1 + len(words) // 20, LENGTHS + len(words).bit_length())
    return np.concatenate([hashed_ngrams(np.frombuffer(data.translate(SHAPE), "uint8"), 4, SHAPES), np.full(repeats, REPEATED), length])


class QualityModel:
    """Labelled documents as latent-semantic vectors. ``examples`` are (text, label) pairs, labels 0 or 1."""

    def __init__(self, examples: list[tuple[str, int]], dimensions: int = 48, sharpness: float = 30.0):
        counts = term_counts([form_terms(text) for text, _ in examples], SIZE)
        self.idf, self.sharpness = inverse_document_frequency(counts), sharpness
        counts *= self.idf
        rows = unit_rows(counts)
        # The leading right singular vectors, by subspace iteration from a fixed start.
        basis = np.random.default_rng(0).standard_normal((SIZE, min(dimensions, len(rows)))).astype("float32")
        for _ in range(8):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        self.basis = basis
        self.vectors = unit_rows(rows @ basis)
        self.labels = np.array([label for _, label in examples], "float32")

    def score(self, texts: list[str]) -> np.ndarray:
        """The share of votes for label 1, for each text."""
        scores = []
        for at in range(0, len(texts), 256):
            counts = term_counts([form_terms(t) for t in texts[at : at + 256]], SIZE)
            cosine = unit_rows(unit_rows(counts * self.idf) @ self.basis) @ self.vectors.T
            votes = np.exp(self.sharpness * (cosine - cosine.max(1, keepdims=True)))
            scores.append(votes @ self.labels / votes.sum(1))
        return np.concatenate(scores).astype("float64").clip(0, 1)


def train_quality_model(texts: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel | None:
    """A model of ``labels.quality`` from about ``sample`` labelled documents. Null labels teach
    nothing. If no labelled document is left there is no model."""
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull())
    rows = bounded_sample(known, texts.select("doc_id", "text"), sample)
    return QualityModel([(r["text"], r["quality"]) for r in rows]) if rows else None


def score_quality(texts: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as texts without any term; without a model every text scores 0.5. Repeats are scored each; other
    columns than ``doc_id`` and ``text`` are left out.
    """
    sent = on_workers(texts.sparkSession, model)

    model_known = model is not None

    def score(batch: pa.RecordBatch) -> dict:
        scores = sent().score(batch.column("text").to_pylist()) if model_known else np.full(batch.num_rows, 0.5)
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": (scores >= threshold).astype("int32")}

    return map_batches(texts.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones.

    Documents whose id's CRC-32 leaves remainder 2 by 4 are held out to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    texts = documents(spark, tables_dir)
    model = train_quality_model(texts, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(texts, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
