"""I-Match fingerprints: hashes of a text's informative terms under many random lexicons.

Terms that almost every document has say little, and terms that almost none has are often noise, so
only terms within a band of inverse document frequency count. A random lexicon keeps a share of
them; a text's hash under it is that of the distinct terms it has there. Texts that differ in a few
terms still agree under every lexicon that lacks those terms, so the share of lexicons under which
two texts agree tells how alike they are. Lexicons come in several densities, as a long text needs
sparse ones and a short text dense ones.

Terms are hashed into a fixed number of buckets, so the document frequencies, and the lexicons made
from them, have a fixed size whatever the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import Batches, documents
from jsonflow.llm.words import WordHasher, mixed

BUCKETS = 1 << 18
SLICES = 16
#: Terms in this share of the documents are informative.
BAND = (0.001, 0.05)
DENSITIES, LEXICONS = (2, 8, 32, 128, 512), 32
SPREAD = 0x9E3779B97F4A7C15


def term_buckets(hasher: WordHasher, text: str | None) -> np.ndarray:
    """The sorted distinct terms of a text."""
    return np.unique(hasher(text) >> np.uint64(64 - 18)).astype("int64")


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each term is, and the number of texts.

    Every task counts its own texts; the counts meet in slices, so no task sees more than its share.
    """

    def count(batches: Batches) -> Batches:
        total, hasher = np.zeros(BUCKETS, "int64"), WordHasher()
        seen = 0
        for batch in batches:
            seen += batch.num_rows
            for text in batch.column("text").to_pylist():
                total[term_buckets(hasher, text)] += 1
        slices = [c.tobytes() for c in total.reshape(SLICES, -1)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), "int32"), "seen": pa.array([seen] * SLICES, "int64"), "counts": slices})

    def add(batches: Batches) -> Batches:
        totals: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["slice"], [0, 0])
                total[0] += row["seen"]
                total[1] = total[1] + np.frombuffer(row["counts"], "int64")
        for k, (seen, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], "int32"), "seen": pa.array([seen], "int64"), "counts": [counts.tobytes()]})

    schema = "slice int, seen long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    rows.sort(key=lambda r: r["slice"])
    return np.concatenate([np.frombuffer(r["counts"], "int64") for r in rows] or [np.zeros(BUCKETS, "int64")]), rows[0]["seen"] if rows else 0


class Fingerprinter:
    """Fingerprints of texts: for each density and lexicon one byte, 0 if the text has no term there.

    A text without any informative term is judged by all its terms. One without terms has zeros only.
    """

    def __init__(self, frequencies: np.ndarray, texts: int):
        self.informative = (frequencies >= BAND[0] * texts) & (frequencies <= BAND[1] * texts)
        self.hasher = WordHasher()
        self.shares = np.zeros((0, 0), "uint64")

    def lexicons(self) -> np.ndarray:
        """What each term adds to the hash under each lexicon: 0 under those that lack it."""
        terms = np.arange(BUCKETS, dtype="uint64")[:, None]
        columns = []
        for density in DENSITIES:
            draws = mixed(mixed(terms * np.uint64(1024) + np.uint64(density)) + np.arange(LEXICONS, dtype="uint64"))
            columns.append(np.where(draws % np.uint64(density) == 0, (draws >> np.uint64(32)).astype("uint32") | np.uint32(1), np.uint32(0)))
        return np.hstack(columns)

    def __call__(self, text: str | None) -> np.ndarray:
        if not self.shares.size:
            self.shares = self.lexicons()
        terms = term_buckets(self.hasher, text)
        chosen = terms[self.informative[terms]]
        shares = self.shares[chosen if len(chosen) else terms]
        hashes = (shares.sum(0, dtype="uint64") * np.uint64(SPREAD) >> np.uint64(40)) % np.uint64(255) + np.uint64(1)
        return np.where((shares != 0).any(0), hashes, 0).astype("uint8")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of lexicons under which two fingerprints agree, of those where either text has a
    term, at the density that leaves about two thirds of them with one. Equal fingerprints: 1."""
    if (a == b).all():
        return 1.0
    used = ((a != 0) | (b != 0)).reshape(len(DENSITIES), LEXICONS)
    same = ((a == b) & (a != 0)).reshape(len(DENSITIES), LEXICONS)
    best = np.abs(used.mean(1) - 0.63).argmin()
    return float(same[best].sum() / max(1, used[best].sum()))


def with_next_text(texts: DataFrame) -> DataFrame:
    """The texts in ranges of ``doc_id``, each range closed by the row that follows it.

    ``range`` groups the rows, ``closing`` marks the row that belongs to the next range; after the
    last range comes the first row of all. Ids alone decide the ranges, so texts move once.
    """
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = texts.select(F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("doc_id"))
    cuts = sorted({int(c) for c in ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges)})
    number = F.lit(0)
    for cut in cuts:
        number = number + (F.col("doc_id") >= cut).cast("int")
    heads = ids.groupBy(number.alias("range")).agg(F.min("doc_id").alias("doc_id")).orderBy("range").collect()
    before = [heads[k - 1]["range"] for k in range(len(heads))]
    spark = texts.sparkSession
    closes = spark.createDataFrame([(h["doc_id"], b) for h, b in zip(heads, before)], "doc_id long, closes int")
    rows = texts.select(F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("doc_id"), "text").withColumn("own", number)
    placed = rows.join(F.broadcast(closes), "doc_id", "left").select(
        "doc_id", "text", F.explode(F.when(F.col("closes").isNull(), F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("closing")))).otherwise(
            F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("closing")), F.struct(F.col("closes").alias("range"), F.lit(True).alias("closing"))))).alias("at"))
    return placed.select("at.range", "at.closing", "doc_id", "text").repartition(ranges, "range").sortWithinPartitions("range", "closing", "doc_id", "text")


def fingerprint_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of every text, and how they follow an edit: half of the text is replaced.

    The edited text keeps the first half; its last floor(n / 2) code points are replaced by as many
    from the start of the next text in order of ``doc_id`` (fewer if that is shorter; the first text
    follows the last). Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal), and the likeness of the text's fingerprint to the edited
    text's (``near_edited``) and the next text's (``near_next``). Null texts count as empty. Rows that
    share an id are ordered by text. A row without id comes first and gets a null ``doc_id`` again.
    """
    frequencies, total = document_frequencies(texts)
    sent = texts.sparkSession.sparkContext.broadcast((frequencies, total))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def follow(batches: Batches) -> Iterator[tuple]:
        """Pairs of a row and the one after it, each as (id, text, fingerprint)."""
        last, last_range, closed = None, None, False
        fingerprint = Fingerprinter(*sent.value)
        for batch in batches:
            for number, closing, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "closing", "doc_id", "text"))):
                if number != last_range:
                    last, last_range, closed = None, number, False
                if closed:
                    continue
                row = (doc_id, text or "", fingerprint(text))
                if last:
                    yield last, row, fingerprint
                last, closed = row, closing

    def run(batches: Batches) -> Batches:
        rows = []
        for (doc_id, text, own), (_, after, following), fingerprint in follow(batches):
            half = len(text) // 2
            edited = text[: len(text) - half] + after[:half]
            changed = fingerprint(edited)
            rows.append((doc_id if doc_id != -(2**63) else None, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(), likeness(own, changed), likeness(own, following)))
            if len(rows) == 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = [f.split(" ")[0] for f in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, "int64" if n in ("doc_id", "n_chars") else None) for n, c in zip(names, zip(*rows))], names)

    return with_next_text(texts).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with a measure of how well they survive edits."""
    return fingerprint_edits(documents(spark, tables_dir))
