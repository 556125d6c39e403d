"""Best-fit packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut: whole sequences from the end, the shorter rest first.
Pieces are then packed by best fit, longest first, in bulk-synchronous rounds. A round takes all
pieces of one length together with all gaps, sorted by size: each piece wants the smallest gap that
holds it, the k-th piece of a length takes the k-th such gap, and gaps that shrink are sorted in for
the next round.

Pieces of equal length are interchangeable, as are gaps of equal size, so a round is decided on run
lengths: how many pieces have each length and how many gaps each size. There are at most as many of
either as a sequence has tokens, whatever the corpus. The cluster does what grows: it encodes the
texts, counts lengths, gives every piece its rank among those of its length, and looks up its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonflow.llm.common import documents, map_batches, stored
from jsonflow.llm.tokens import piece_table_on_workers, tokenizer_path

END_OF_DOCUMENT = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def cut_documents(texts: DataFrame, path: str, size: int) -> DataFrame:
    """A row for each piece of each document. ``nth`` counts the pieces of one length in a task."""
    table = piece_table_on_workers(texts.sparkSession, path, by_piece=False)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    seen: dict[int, int] = defaultdict(int)

    def cut(batch: pa.RecordBatch) -> dict:
        task = TaskContext.get().partitionId()
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = table().encode(text or "").tobytes() + end
            total = len(ids) // 4
            bounds = [0, *range(total % size or size, total + 1, size)]
            for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                length = stop - start
                rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                seen[length] += 1
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"), zip(*rows)))

    return map_batches(texts.select("doc_id", "text"), cut, PIECES)


def plan_places(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows (length, first rank, first
    sequence, offset): from its first rank on, consecutive pieces go to consecutive sequences."""
    gaps: dict[int, deque] = defaultdict(deque)  # by size: runs (first sequence, how many)
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, size) if gaps[g]), None)
            if gap is None:
                # No gap holds it: open as many sequences as the pieces left fill.
                gap, opened = size, -(-left // (size // length))
                gaps[size].append((sequences, opened))
                sequences += opened
            first, free = gaps[gap].popleft()
            taken = min(left, free)
            places.append((length, rank, first, size - gap))
            if free > taken:
                gaps[gap].appendleft((first + taken, free - taken))
            if gap > length:
                gaps[gap - length].append((first, taken))
            rank, left = rank + taken, left - taken
    return np.array(places, "int64").reshape(-1, 4)


def pack_documents(texts: DataFrame, path: str, size: int = 1024) -> DataFrame:
    """Every document's token ids, closed by id 2, packed into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset`` in that sequence. A null or empty text is a piece of the closing id alone. Rows
    that repeat are packed each; an empty table gives no rows; other columns are left out.
    """
    pieces = stored(cut_documents(texts, path, size), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_places(totals, size)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    before = by_task.select("task", "length", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["task", "length"])

    def place(batch: pa.RecordBatch) -> dict:
        column = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "nth", "before")}
        rank, span = column["before"] + column["nth"], 1 << 50
        at = np.searchsorted(places[:, 0] * span + places[:, 1], column["length"] * span + rank, side="right") - 1
        kept = {name: batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        return kept | {"sequence_id": places[at, 2] + rank - places[at, 1], "offset": places[at, 3]}

    return map_batches(ranked, place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 1024-token training sequences with as little padding as it can."""
    return pack_documents(documents(spark, tables_dir), tokenizer_path())
