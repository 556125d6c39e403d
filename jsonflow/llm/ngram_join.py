"""Near-duplicate documents: a prefix-tree join on sets of word n-grams.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.75.

*Routing.* Min-hash banding decides which sets may meet: under each of forty orders, the first three shingles
of a set make a band, and sets that share any band may meet. Similar sets share a given band with
probability 0.42 or more, so a link is missed with a probability below one in a billion, while documents
that only have a passage in common rarely meet.

*Join.* Sets that may meet, directly or through others, form a group. In a group, shingles are
ordered from the most common to the rarest, so that similar sets share long paths of the tree. A
set is compared only with those that share one of its rarest shingles, as all similar ones do, and are
not yet linked with it; its overlap with a shared path is counted once for all of them below it. Sets
that merely have common shingles, such as a passage, are thus never compared, and copies are never
expanded into pairs.

Documents with equal sets are one node throughout. A group that is too large for one task is dealt
into blocks. Each block is first joined with the first one, which mostly links the whole group. Two sets
that are linked by then need no comparison, so only the sets outside the group's largest component
are joined with all blocks. The work for a group of near copies thus grows with its size, not its square.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import documents, map_batches, stored
from jsonflow.llm.components import connected_components
from jsonflow.llm.words import BASE, WordHasher, mixed

WORDS = 5
SIMILARITY = 75  # per cent
ORDERS, DEPTH = 40, 3
#: Sets up to this size also meet when only their first shingles agree.
SMALL_SET = 16
#: Shingles that one task joins at once.
GROUP_SHINGLES = 1_000_000
FACTORS = mixed(np.arange(1, ORDERS + 1, dtype="uint64")) | np.uint64(1)


def shingles(hasher: WordHasher, text: str | None) -> np.ndarray:
    """The sorted set of a text's shingles: five words each, or all words of a shorter text."""
    words = hasher(text)
    count = min(WORDS, len(words))
    if not count:
        return words
    total = words[: len(words) - count + 1].copy()
    for k in range(1, count):
        total = total * np.uint64(BASE) + words[k : len(words) - count + 1 + k]
    return np.unique(mixed(total + np.uint64(count)))


def bands(found: np.ndarray) -> np.ndarray:
    """The bands of a set: sets that share one may meet."""
    if not len(found):
        return found
    ordered = found * FACTORS[:, None]
    depth = min(DEPTH, len(found))
    first = np.sort(np.partition(ordered, depth - 1, axis=1)[:, :depth], axis=1)
    path = FACTORS.copy()
    names = []
    for k in range(depth):
        path = mixed(path * np.uint64(BASE) + first[:, k])
        if k == depth - 1 or (k == 0 and len(found) <= SMALL_SET):
            names.append(path)
    return np.unique(np.concatenate(names))


class PrefixTree:
    """Distinct sets of small integers, each sorted, as a tree with one node per shared stretch."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        # Nodes: parent, parent's depth, own depth, a set that runs through it.
        self.parent, self.start, self.stop, self.through = [-1], [0], [0], [order[0]]
        path, before, ends = [0], None, [0] * len(sets)
        for i in order:
            shared = 0
            if before is not None:
                a, b = sets[before], sets[i]
                size = min(len(a), len(b))
                differs = a[:size] != b[:size]
                shared = int(differs.argmax()) if differs.any() else size
            last = None
            while self.stop[path[-1]] > shared:
                last = path.pop()
            if self.stop[path[-1]] < shared:
                # The sets part in the middle of a stretch: cut it in two.
                upper = self._add(path[-1], self.start[last], shared, i)
                self.parent[last], self.start[last] = upper, shared
                path.append(upper)
            path.append(self._add(path[-1], shared, len(sets[i]), i))
            ends[i] = path[-1]
            before = i
        self.stretches = [sets[i][a:b] for i, a, b in zip(self.through, self.start, self.stop)]
        self.lengths = np.subtract(self.stop, self.start)
        self.paths = [np.array(self._path(end)) for end in ends]

    def _add(self, parent: int, start: int, stop: int, through: int) -> int:
        for column, value in ((self.parent, parent), (self.start, start), (self.stop, stop), (self.through, through)):
            column.append(value)
        return len(self.start) - 1

    def _path(self, node: int) -> list[int]:
        path = []
        while node > 0:
            path.append(node)
            node = self.parent[node]
        return path

    def overlaps(self, present: np.ndarray, with_sets: np.ndarray) -> np.ndarray:
        """How many of the integers marked in ``present`` each of these sets has. A stretch that several
        of them share is counted once."""
        paths = [self.paths[i] for i in with_sets]
        nodes, at = np.unique(np.concatenate(paths), return_inverse=True)
        counts = sums(present[np.concatenate([self.stretches[n] for n in nodes])], self.lengths[nodes])
        return sums(counts[at], [len(p) for p in paths])


def sums(values: np.ndarray, lengths: np.ndarray | list[int]) -> np.ndarray:
    """The sums of successive parts of ``values``, none of them empty."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths, dtype="int64")


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each of the distinct, non-empty ``sets`` the first one that it is linked with, also through others."""
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), "int64")
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    sizes = np.array([len(s) for s in sets])
    sets = [np.sort(part) for part in np.split(rank[numbers], np.cumsum(sizes)[:-1])]
    tree = PrefixTree(sets)

    # Similar sets differ in so few shingles that they share one of the rarest of each.
    rare = [s[-(len(s) * (100 - SIMILARITY) // 100 + 1) :] for s in sets]
    shingle = np.concatenate(rare)
    order = np.argsort(shingle, kind="stable")
    having = np.split(np.repeat(np.arange(len(sets)), [len(r) for r in rare])[order], np.searchsorted(shingle[order], np.arange(1, len(counts))))

    group = np.arange(len(sets))
    settled = np.zeros(len(counts), bool)  # rare shingles whose sets are all linked
    present, meets = np.zeros(len(counts), bool), np.zeros(len(sets), bool)
    for x, own in enumerate(sets):
        open_ones = rare[x][~settled[rare[x]]]
        if not len(open_ones):
            continue
        owners = [having[r] for r in open_ones]
        every = np.concatenate(owners)
        meets[every] = True
        near = x + 1 + np.flatnonzero(meets[x + 1 :])
        meets[every] = False
        near = near[(group[near] != group[x]) & (100 * np.minimum(sizes[near], len(own)) >= SIMILARITY * np.maximum(sizes[near], len(own)))]
        if len(near):
            present[own] = True
            shared = tree.overlaps(present, near)
            present[own] = False
            linked = group[near[100 * shared >= SIMILARITY * (len(own) + sizes[near] - shared)]]
            if len(linked):
                linked = np.append(linked, group[x])
                group[np.isin(group, linked)] = linked.min()
        settled[open_ones] = sums(group[every] != group[x], [len(o) for o in owners]) == 0
    return group


def _blocks(shingles: Column) -> Column:
    return F.ceil(shingles / GROUP_SHINGLES).cast("int")


def _with_first_block(members: DataFrame) -> DataFrame:
    """Tasks that join each block of a group with its first block, or the only block with itself."""
    last = F.col("blocks") - 1
    others = F.when(F.col("own") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array("own"))
    return members.select(F.col("node").alias("doc_id"), "group", F.lit(0).alias("block"), F.explode(others).alias("with_block"))


def _with_unsettled_sets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Tasks that join every block of a group with the sets outside the group's largest component."""
    named = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = stored(named, "named-sets")
    sizes = named.groupBy("group", "component").agg(F.sum("size").alias("size"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("total"))
    rest = largest.select("group", F.col("largest.component").alias("settled"), _blocks(F.col("total") - F.col("largest.size")).alias("parts"))
    named = named.join(stored(rest.where("parts > 0"), "unsettled-groups"), "group")
    every = named.select(F.col("node").alias("doc_id"), "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("block"), F.col("own").alias("with_block"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), "parts").cast("int")
    unsettled = named.where("component != settled").select(
        F.col("node").alias("doc_id"), "group", part.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with_block")
    )
    return every.unionByName(unsettled)


def link_near_duplicates(texts: DataFrame) -> DataFrame:
    """The near-duplicate component of each document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest ``doc_id`` that it is linked with, directly or through others.

    Documents without a word (also null texts) have an empty set and link with nothing. Rows without
    an id link with nothing and have no component. Rows that repeat an id are returned each. Other
    columns are left out.
    """

    def describe(batch: pa.RecordBatch) -> dict:
        hasher = WordHasher()
        found = [shingles(hasher, text) for text in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": [len(s) for s in found],
            "set_id": [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found],
            "bands": [bands(s).view("int64") for s in found],
        }

    texts = texts.select("doc_id", "text")
    sets = stored(map_batches(texts, describe, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sets")
    linkable = sets.where("doc_id is not null and set_id is not null")
    nodes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))

    # Sets with a common band meet through its smallest node.
    first = linkable.join(nodes.withColumnRenamed("node", "doc_id").select("doc_id", "set_id"), ["doc_id", "set_id"])
    in_band = first.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))
    smallest = in_band.groupBy("band").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = connected_components(in_band.join(smallest, "band").select("a", F.col("node").alias("b")))

    members = groups.join(nodes, "node").select("node", F.col("component").alias("group"), "size")
    large = stored(members.groupBy("group").agg(_blocks(F.sum("size")).alias("blocks")).where("blocks > 1"), "large-groups")
    members = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def join_group(group: pa.Table) -> pa.Table:
        hasher = WordHasher()
        rows = dict(zip(group.column("doc_id").to_pylist(), group.column("text").to_pylist()))
        ids = np.array(sorted(rows))
        with_first = linked_groups([shingles(hasher, rows[i]) for i in ids.tolist()])
        return pa.table({"a": ids[with_first], "b": ids})

    def links(tasks: DataFrame) -> DataFrame:
        return texts.join(tasks, "doc_id").groupBy("group", "block", "with_block").applyInArrow(join_group, "a long, b long")

    components = connected_components(links(_with_first_block(members)))
    if not large.where("blocks > 2").isEmpty():
        known = components.select(F.col("component").alias("a"), F.col("node").alias("b"))
        components = connected_components(known.unionByName(links(_with_unsettled_sets(members.where("blocks > 2"), components))))
    named = nodes.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, so that one of each group can be kept."""
    return link_near_duplicates(documents(spark, tables_dir))
