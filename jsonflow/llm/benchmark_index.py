"""Benchmark decontamination: find test phrases in the corpus with an FM-index per shard.

Each shard of documents gets an index of its own, built and searched in one task. Phrases, windows of
ten consecutive words of a benchmark text, are matched from their last word to their first: rank
queries on a wavelet matrix narrow the range of sorted suffixes that start with the words matched so
far. Sampled suffix positions turn what is left of the range into places in the documents, and
overlapping places merge into the spans to remove.

Only stretches of words that all occur in some benchmark text can hold a phrase, so only those are
indexed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jsonflow.llm.common import documents, map_batches, on_workers, spare_name, stored
from jsonflow.sources.tables import read_table

WINDOW = 10
#: What is sent to every worker at once; larger benchmarks are searched in parts.
#: At this size their phrases take some 40 megabytes in each.
MOST_BENCHMARK_CHARACTERS = 4_000_000
#: Letters and digits, and all characters outside ASCII, make words; A-Z count as a-z.
FOLD = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
SAMPLE = 8
#: Texts indexed together at most; every index is searched for all phrases.
SHARD = 10_000
#: Of a text: its number of words, the merged spans [start, end) of words inside phrases, and their items.
Found = tuple[int, np.ndarray, set]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class FMIndex:
    """An index of ``symbols``, positive integers, in which 0 ends a stretch."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0) if not len(symbols) or symbols[-1] else symbols
        n, ends = len(symbols), symbols == 0
        # Sort suffixes by their first 1, 2, 4, ... symbols; each end differs from all others.
        rank = np.where(ends, np.cumsum(ends) - 1, symbols + ends.sum())
        width = 1
        while True:
            following = np.zeros(n, "int64")
            following[: n - width] = rank[width:] + 1 if width < n else 0
            keys = rank * (int(rank.max()) + 2 + n) + following
            order = np.argsort(keys, kind="stable")
            changes = np.concatenate([[0], np.diff(keys[order]) != 0]).cumsum()
            rank = np.empty(n, "int64")
            rank[order] = changes
            if changes[-1] == n - 1:
                break
            width *= 2
        self.before = symbols[order - 1]  # the symbol before each suffix
        self.first = np.searchsorted(symbols[order], np.arange(int(symbols.max()) + 2))
        sampled = (np.arange(n) % SAMPLE == 0) | np.concatenate([[True], ends[:-1]])
        self.position = np.where(sampled[order], order, -1)
        # Wavelet matrix: bit by bit, zeros move before ones.
        self.levels, level = [], self.before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = level >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((ones == 0).sum())))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each symbol comes before the suffixes up to ``stop``."""
        start = np.zeros_like(stop)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            start, stop = (np.where(one, zeros + ones[at], at - ones[at]) for at in (start, stop))
        return stop - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase, a row of symbols. A phrase is left as soon
        as no suffix starts with the words matched so far."""
        found = np.zeros((2, len(phrases)), "int64")
        left, low, high = np.arange(len(phrases)), found[0], found[1] + len(self.before)
        occurs = np.diff(self.first) > 0
        for column in phrases.T[::-1]:
            symbol = column[left]
            known = symbol < len(occurs)
            known[known] = occurs[symbol[known]]
            left, symbol, low, high = left[known], symbol[known], low[known], high[known]
            low, high = (self.first[symbol] + self.rank(symbol, at) for at in (low, high))
            some = high > low
            left, low, high = left[some], low[some], high[some]
        found[:, left] = low, high
        return found[0], found[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions of suffixes: step back to a sampled one and count the steps."""
        found, steps = self.position[rows], np.zeros(len(rows), "int64")
        while (open_ := found < 0).any():
            symbol = self.before[rows[open_]]
            rows = rows.copy()
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            found = np.where(open_, self.position[rows], found)
        return found + steps


def merged(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The spans [place, end) in order, those that touch or overlap as one."""
    if not len(places):
        return np.zeros((0, 2), "int64")
    order = np.argsort(places, kind="stable")
    places, ends = places[order], np.maximum.accumulate(ends[order])
    opens = np.concatenate([[True], places[1:] > ends[:-1]])
    return np.stack([places[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]], 1)


class Benchmark:
    """The phrases of benchmark items, given as (id, text): windows of ten words, or the whole of a
    shorter text. Texts without a word have none."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.symbols: dict[bytes, int] = {}
        self.items = [str(item) for item, _ in items]
        windows: dict[int, list] = defaultdict(list)
        for k, (_, text) in enumerate(items):
            numbers = np.array([self.symbols.setdefault(w, len(self.symbols) + 1) for w in words_of(text)], "int32")
            if len(numbers):
                own = sliding_window_view(numbers, min(WINDOW, len(numbers)))
                windows[own.shape[1]].append((own, np.full(len(own), k)))
        # By length: the distinct phrases, and for each the range of its items in a list.
        self.phrases = {}
        for length, found in windows.items():
            phrases, which = np.unique(np.concatenate([w for w, _ in found]), axis=0, return_inverse=True)
            which, owners = np.unique(np.stack([which.ravel(), np.concatenate([k for _, k in found])]), axis=1)
            self.phrases[length] = phrases, np.searchsorted(which, np.arange(len(phrases) + 1)), owners

    def search(self, texts: list[str | None]) -> list[Found]:
        """For each text its number of words, the merged spans [start, end) of words inside phrases,
        and the items that they come from."""
        numbers = [np.fromiter(map(self.symbols.get, words, repeat(0)), "int64", len(words)) for words in map(words_of, texts)]
        sizes = np.array([len(x) for x in numbers])
        starts = np.cumsum(sizes + 1) - sizes - 1
        result = [(int(size), np.zeros((0, 2), "int64"), set()) for size in sizes]
        if not self.phrases:
            return result
        shard = np.concatenate([part for x in numbers for part in (x, [0])]).astype("int64")
        edges = np.flatnonzero(np.diff(np.concatenate([[0], shard != 0, [0]])))
        lengths = edges[1::2] - edges[::2]
        long_enough = lengths >= min(self.phrases)
        first, lengths = edges[::2][long_enough], lengths[long_enough]
        if not len(first):
            return result
        offsets = np.cumsum(lengths + 1) - lengths - 1
        origin = np.arange(int((lengths + 1).sum())) + np.repeat(first - offsets, lengths + 1)
        index = FMIndex(shard[origin])
        places, ends = [], []
        for length, (phrases, first_owner, owners) in self.phrases.items():
            low, high = index.search(phrases)
            counts = high - low
            which = np.repeat(np.arange(len(phrases)), counts)
            rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            at = origin[index.locate(rows)]
            text = np.searchsorted(starts, at, side="right") - 1
            for t, phrase in {*zip(text.tolist(), which.tolist())}:
                result[t][2].update(self.items[k] for k in owners[first_owner[phrase] : first_owner[phrase + 1]])
            places.append(at)
            ends.append(at + length)
        spans = merged(np.concatenate(places), np.concatenate(ends))
        texts_hit = np.searchsorted(starts, spans[:, 0], side="right") - 1
        for t in np.unique(texts_hit):
            size, _, items = result[t]
            result[t] = (size, spans[texts_hit == t] - starts[t], items)
        return result


def pieces_of(text: str | None, most: int) -> Iterator[str | None]:
    """A text cut into pieces of about ``most`` bytes that together have the same phrases."""
    if len(text or "") <= most:
        yield text
        return
    words, start = words_of(text), 0
    before = np.cumsum([0, *(len(w) + 1 for w in words)])
    while True:
        end = max(start + WINDOW, int(np.searchsorted(before, before[start] + most, side="right")) - 1)
        yield b" ".join(words[start:end]).decode()
        if end >= len(words):
            return
        start = end - WINDOW + 1


def parts_of(items: Iterable[tuple[object, str | None]], most: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in lists of at most about ``most`` characters; long texts are spread over several."""
    part, size = [], 0
    for item, text in items:
        for piece in pieces_of(text, most):
            if part and size + len(piece or "") > most:
                yield part
                part, size = [], 0
            part.append((item, piece))
            size += len(piece or "")
    yield part


def search_benchmark(texts: DataFrame, items: DataFrame, finish: Callable[[pa.RecordBatch, list[Found]], dict], schema: str | StructType) -> DataFrame:
    """``texts`` searched for the phrases of a benchmark table (``item_id``, ``text``). ``finish`` makes
    the new columns of a batch from what was found in each text.

    A benchmark too large to be sent at once is searched part by part, each result stored, so that
    the driver and the workers hold one part at a time.
    """
    spark, items = texts.sparkSession, items.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size <= MOST_BENCHMARK_CHARACTERS:
        sent = on_workers(spark, Benchmark([tuple(r) for r in items.collect()]))
        return map_batches(texts, lambda batch: finish(batch, sent().search(batch.column("text").to_pylist())), schema, SHARD)

    key = spare_name(texts, "_row")
    rows = stored(texts.withColumn(key, F.monotonically_increasing_id()), "benchmark-texts")
    hits = []
    for part in parts_of(map(tuple, items.repartition(1 + size // MOST_BENCHMARK_CHARACTERS).toLocalIterator()), MOST_BENCHMARK_CHARACTERS):
        hits.append(stored(_hits(rows.select(F.col(key).alias("_row"), "text"), on_workers(spark, Benchmark(part))), "benchmark-part"))
    together = [F.flatten(F.collect_list(name)).alias(name) for name in ("_starts", "_ends", "_items")]
    found = rows.join(reduce(DataFrame.union, hits).groupBy(F.col("_row").alias(key)).agg(*together), key, "left")

    def merge(batch: pa.RecordBatch) -> dict:
        columns = [batch.column(name).to_pylist() for name in ("text", "_starts", "_ends", "_items")]
        return finish(batch, [(len(words_of(t)), merged(np.array(a or [], "int64"), np.array(b or [], "int64")), set(names or [])) for t, a, b, names in zip(*columns)])

    return map_batches(found, merge, schema)


def _hits(rows: DataFrame, sent: Callable[[], Benchmark]) -> DataFrame:
    """The rows with a phrase of one part of a benchmark: where their spans start and end, and the items."""

    def search(batch: pa.RecordBatch) -> dict:
        found = [(row, spans, names) for row, (_, spans, names) in zip(batch.column("_row").to_pylist(), sent().search(batch.column("text").to_pylist())) if names]
        return {
            "_row": [row for row, _, _ in found],
            "_starts": [spans[:, 0].tolist() for _, spans, _ in found],
            "_ends": [spans[:, 1].tolist() for _, spans, _ in found],
            "_items": [sorted(names) for _, _, names in found],
        }

    return map_batches(rows, search, "_row long, _starts array<long>, _ends array<long>, _items array<string>", SHARD)


def find_benchmark_phrases(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Words of ``texts`` that repeat a phrase of the benchmark ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any phrase), ``n_items`` and
    ``items_sha256`` (the items found, sorted as strings and joined by commas), ``contaminated``, and
    ``spans``, the ranges of words hit. Null and empty texts have no words; an empty benchmark hits
    none. Repeats are searched each; other columns are left out.
    """

    def counted(batch: pa.RecordBatch, found: list[Found]) -> dict:
        hit = [int((spans[:, 1] - spans[:, 0]).sum()) for _, spans, _ in found]
        return {
            "doc_id": batch.column("doc_id"),
            "n_words": [size for size, _, _ in found],
            "n_hit": hit,
            "n_items": [len(names) for _, _, names in found],
            "items_sha256": [hashlib.sha256(",".join(sorted(names)).encode()).hexdigest() for _, _, names in found],
            "contaminated": [n > 0 for n in hit],
            "spans": [[{"start": a, "end": b} for a, b in spans.tolist()] for _, spans, _ in found],
        }

    return search_benchmark(texts.select("doc_id", "text"), items, counted, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans array<struct<start: long, end: long>>")


def without_words(text: str, spans: list) -> str:
    """The text without the given ranges of words, and without the characters between those words."""
    data = text.encode()
    inside = np.frombuffer(data.translate(FOLD), "uint8") != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : edges[2 * start]])
        at = edges[2 * end - 1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark_phrases(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``texts`` with every benchmark phrase cut out of ``text``; all rows and columns stay."""
    names = texts.columns

    def cut(batch: pa.RecordBatch, found: list[Found]) -> dict:
        cleaned = [without_words(v, spans.tolist()) if len(spans) else v for v, (_, spans, _) in zip(batch.column("text").to_pylist(), found)]
        return {name: batch.column(name) for name in names} | {"text": cleaned}

    return search_benchmark(texts, items, cut, texts.schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark texts, so that scores on that benchmark stay honest."""
    return find_benchmark_phrases(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
