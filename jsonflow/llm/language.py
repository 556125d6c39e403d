"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of its letter trigrams. Each language has several centroids, found by
clustering its training vectors, so that different kinds of text in one language keep their own.
A text gets the language of the centroid with the highest cosine. It is rejected, as no text in any
known language, if it is much farther from that centroid than training texts are from theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import map_batches, on_workers
from jsonflow.llm.ngrams import SparseRow, dense_blocks, hashed_ngrams, sparse_unit_rows, term_counts, unit_rows
from jsonflow.sources.tables import read_table

UNKNOWN = "und"
SIZE = 8192
#: Letters for Spark; Python's ``str.isalpha`` knows the same.
LETTER = r"\p{L}"
#: Rows are ordered by hashes from 0 to below this number.
HASHES = 2**52
#: Lower case for A-Z; other ASCII characters than letters count as spaces.
FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    words = b" ".join((text or "").encode().translate(FOLD).split())
    return hashed_ngrams(np.frombuffer(b" " + words + b" ", "uint8"), 3, SIZE)


def cluster_centroids(rows: list[SparseRow], k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of unit rows by cosine, started from rows far from each other."""
    centres = next(dense_blocks(rows[:1], SIZE))
    while len(centres) < min(k, len(rows)):
        farthest = int(np.concatenate([(block @ centres.T).max(1) for block in dense_blocks(rows, SIZE)]).argmin())
        centres = np.vstack([centres, *dense_blocks([rows[farthest]], SIZE)])
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        for block in dense_blocks(rows, SIZE):
            nearest = (block @ centres.T).argmax(1)
            sums += np.stack([block[nearest == j].sum(0) for j in range(len(centres))])
        centres = unit_rows(np.where(sums.any(1, keepdims=True), sums, centres))
    return centres


class LanguageModel:
    """Centroids of each language in ``examples``, (text, language) pairs, and how near to the
    nearest one a text must be: ``slack`` times the cosine that all but a thousandth of them have.
    A text with few distinct trigrams can't come as near, so less is asked of it."""

    def __init__(self, examples: list[tuple[str, str]], centroids: int = 4, slack: float = 0.5):
        rows, self.idf = sparse_unit_rows((trigrams(text) for text, _ in examples), SIZE)
        own: dict[str, list[SparseRow]] = {lang: [] for lang in sorted({lang for _, lang in examples})}
        for row, (_, lang) in zip(rows, examples):
            own[lang].append(row)
        found = {lang: cluster_centroids(its, centroids) for lang, its in own.items()}
        self.languages = np.repeat(list(found), [len(c) for c in found.values()])
        self.centres = np.vstack(list(found.values()))
        cosine = np.concatenate([(block @ self.centres.T).max(1) for block in dense_blocks(rows, SIZE)])
        self.least = slack * float(np.quantile(cosine / self.reach(np.array([len(ids) for ids, _ in rows])), 0.001))

    @staticmethod
    def reach(distinct: np.ndarray) -> np.ndarray:
        return np.sqrt(np.minimum(1, distinct / 400))

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of each text, the cosine with its centroid and whether that is near enough."""
        names, cosines, near = [], [], []
        for at in range(0, len(texts), 256):
            counts = term_counts([trigrams(t) for t in texts[at : at + 256]], SIZE)
            cosine = unit_rows(counts * self.idf) @ self.centres.T
            names.append(self.languages[cosine.argmax(1)])
            cosines.append(cosine.max(1))
            near.append(cosine.max(1) >= self.least * self.reach((counts > 0).sum(1)))
        return np.concatenate(names), np.concatenate(cosines).clip(0, 1), np.concatenate(near)


def train_language_model(texts: DataFrame, sample: int = 3000, least: int = 300) -> LanguageModel | None:
    """A model of the ``lang`` values of ``texts``, from about ``sample`` labelled rows.

    Every language has an equal share, and about ``least`` rows at any rate; one with fewer rows gives
    them all. So rare languages are learnt too, however large the table is. Rows are taken in the order
    of a hash, repeats once. Rows with a null language or without a letter teach nothing. If no row is
    left there is no model.
    """
    order = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(HASHES - 1))
    known = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", order.alias("at"), "text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("at").alias("n")).collect()
    if not sizes:
        return None
    share = max(least, sample // len(sizes))
    ends = texts.sparkSession.createDataFrame([(r["lang"], int(HASHES * min(1, share / r["n"]))) for r in sizes], "lang string, end long")
    chosen = known.join(F.broadcast(ends), "lang").where("at < end").select("lang", "at", "text").distinct()
    return LanguageModel([(r["text"], r["lang"]) for r in chosen.orderBy("lang", "at").collect()])


def _judge(model: LanguageModel | None, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, cosine and whether it is rejected, for each text."""
    names, cosine, near = model.nearest(texts) if model else (np.full(len(texts), UNKNOWN), np.zeros(len(texts)), np.ones(len(texts), bool))
    letters = np.array([any(map(str.isalpha, t or "")) for t in texts])
    return np.where(letters, names, UNKNOWN), np.where(letters, cosine, 0.0), ~(letters & near)


def identify_languages(texts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each text.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. All other rows get the
    nearest language, also those rejected for their distance. Without a model all are ``und``, and only
    those without a letter are rejected. Repeats are judged each; columns other
    than ``doc_id`` and ``text`` are left out.
    """
    sent = on_workers(texts.sparkSession, model)

    def identify(batch: pa.RecordBatch) -> dict:
        names, score, rejected = _judge(sent(), batch.column("text").to_pylist())
        return {"doc_id": batch.column("doc_id"), "lang_pred": names.tolist(), "score": score, "rejected": rejected}

    return map_batches(texts.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_known_languages(texts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``texts`` that :func:`identify_languages` doesn't reject, with all their columns."""
    sent = on_workers(texts.sparkSession, model)

    def keep(batch: pa.RecordBatch) -> dict:
        kept = batch.filter(pa.array(~_judge(sent(), batch.column("text").to_pylist())[2]))
        return dict(zip(kept.schema.names, kept.columns))

    return map_batches(texts, keep, texts.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them.

    Documents whose id's CRC-32 leaves remainder 1 by 3 are held out to measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(texts.where(~held_out))
    found = identify_languages(texts.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
