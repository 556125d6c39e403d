"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

The tree is found by peeling. Starting from the deepest level, conversations that end there join the nodes
that survive from below; every node is finished, loses its last turn, and is merged with those that now
read the same. So nodes are discovered and summed up in one pass, and a node never needs its members.

To spread the work, distinct conversations are sorted by their turns and dealt out in ranges. A range
finishes all nodes but those on its first and its last path, which other ranges may share. Those two paths
are all that is left for a last task, whatever lies between them, and a hot beginning is split like any
other. Turns are compared by 128-bit digests; texts are hashed where they are read and never move.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonflow.llm.common import Batches, map_batches, map_rows, rows_of, stored

ROOT = b""
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODES = (
    "key binary, parent binary, depth long, size long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends string, finished boolean"
)
PIECES = "end binary, conv_id long, n_convs long, ids string"
ENDS = "conv_id long, n_convs long, ends string"


@dataclass(slots=True)
class Node:
    """What is known of a node so far. ``path`` holds (key, size of the last text) of its ancestors and,
    at place ``at``, of itself; it may go on below, and need not reach up to the root."""

    path: list[tuple[bytes, int]]
    at: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    ends: str | None = None


def merge(level: dict[bytes, Node], node: Node) -> None:
    """Add ``node`` to what its level knows of the same node."""
    known = level.setdefault(node.path[node.at][0], node)
    if known is node:
        return
    if node.at > known.at:
        known.path, known.at = node.path, node.at
    if known.conv_id is None or (node.conv_id is not None and node.conv_id < known.conv_id):
        known.conv_id = node.conv_id
    known.n_convs += node.n_convs
    known.n_children += node.n_children
    known.n_leaves += node.n_leaves
    known.saved_bytes += node.saved_bytes
    known.ends = known.ends or node.ends


def peel(ended: dict[int, list[Node]], still_open: set[bytes]) -> Iterator[tuple[int, Node, bool]]:
    """Every node at or above those ``ended`` at each depth, with its depth and whether it is finished.
    Nodes ``still_open`` are not; with a node, its ancestors have to be open too."""
    alive: dict[bytes, Node] = {}
    for depth in range(max(ended, default=-1), -1, -1):
        for node in ended.get(depth, ()):
            merge(alive, node)
        shorter: dict[bytes, Node] = {}
        for key, node in alive.items():
            if key not in still_open:
                node.n_leaves = node.n_leaves or 1
                node.saved_bytes += (node.n_convs - 1) * node.path[node.at][1]
                if depth:
                    merge(shorter, Node(node.path, node.at - 1, node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_bytes))
            yield depth, node, key not in still_open
        alive = shorter


def node_row(depth: int, node: Node, finished: bool) -> tuple:
    (key, size), parent = node.path[node.at], node.path[node.at - 1][0] if depth else None
    return key, parent, depth, size, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved_bytes, node.ends, finished


def peel_range(batches: Batches) -> Iterator[tuple]:
    """Node rows of one range of sorted conversations. Each batch is peeled on its own; nodes on the first
    path of the range or the last path so far stay open and are carried on."""
    first, last, carried = None, None, defaultdict(list)
    for batch in batches:
        for conv_id, n_convs, ends, keys, sizes in rows_of([batch]):
            last = [(ROOT, 0), *zip(keys, sizes)]
            carried[len(keys)].append(Node(last, len(keys), conv_id, n_convs, ends=ends))
            first = first or last
        if last is None:
            continue
        for path in (first, last):
            for depth in range(len(path)):
                carried[depth].append(Node(path, depth))
        ended, carried = carried, defaultdict(list)
        for depth, node, finished in peel(ended, {key for path in (first, last) for key, _ in path}):
            if finished:
                yield node_row(depth, node, True)
            else:
                carried[depth].append(node)
    yield from (node_row(depth, node, False) for depth, nodes in carried.items() for node in nodes)


def finish_open_nodes(batches: Batches) -> Iterator[tuple]:
    """Finished rows of the nodes that ranges left open: at most two paths of each."""
    ended = defaultdict(list)
    for key, parent, depth, size, *known, _ in rows_of(batches):
        path = [(parent, 0), (key, size)] if depth else [(key, size)]
        ended[depth].append(Node(path, len(path) - 1, *known))
    return (node_row(*found) for found in peel(ended, set()))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``end`` (the key of its last node), ``keys`` of all its nodes but the root, and the
    ``sizes`` of their last texts, for each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    whole = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "left")
    whole = whole.select("conv_id", F.coalesce("turns.digest", F.array()).alias("digests"), F.coalesce("turns.size", F.array()).alias("sizes"))

    def chain(batch: pa.RecordBatch) -> dict:
        keys = []
        for digests in batch.column("digests").to_pylist():
            path, key = [], ROOT
            for digest in digests:
                key = hashlib.md5(key + digest).digest()
                path.append(key)
            keys.append(path)
        return {"conv_id": batch.column("conv_id"), "end": [path[-1] if path else ROOT for path in keys], "keys": keys, "sizes": batch.column("sizes")}

    return map_batches(whole, chain, "conv_id long, end binary, keys array<binary>, sizes array<long>")


def join_ids(batches: Batches) -> Iterator[tuple]:
    """The sorted ids of conversations that end at the same node, joined by commas within each batch."""
    for batch in batches:
        for end, group in groupby(rows_of([batch]), itemgetter(0)):
            ids = [conv_id for _, conv_id in group]
            yield end, ids[0], len(ids), ",".join(map(str, ids))


def hash_ids(batches: Batches) -> Iterator[tuple]:
    """First id, number and SHA-256 of all ids that end at a node, read piece by piece."""
    for _, group in groupby(rows_of(batches), itemgetter(0)):
        _, conv_id, n_convs, ids = next(group)
        digest = hashlib.sha256(ids.encode())
        for _, _, n, ids in group:
            n_convs += n
            digest.update(b"," + ids.encode())
        yield conv_id, n_convs, digest.hexdigest()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), from the root, which is empty, down to whole conversations.

    ``conv_id`` is the smallest member and ``depth`` the number of turns, which together name a node;
    ``parent_conv_id`` names the node with one turn fewer. ``n_convs`` counts members, ``n_children`` the
    nodes right below, ``n_leaves`` the childless nodes at or below, ``saved_bytes`` the bytes of text that
    needn't be repeated if members share this node and those below. ``ends_sha256`` hashes the ids, sorted
    and joined by commas, of members that end here.

    Turns are taken by number, those without one first; equal numbers in the order of their digests. A null
    role or text counts as empty. Rows without ``conv_id`` are left out; ``conversations`` may name more ids,
    which count even without turns. Without any conversation there is no node. Of a conversation, only
    digests and sizes are gathered, 40 bytes a turn; however long its texts, they stay where they are.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    pieces = paths.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    pieces = map_rows(pieces, join_ids, PIECES)
    ends = map_rows(pieces.repartition("end").sortWithinPartitions("end", "conv_id"), hash_ids, ENDS)
    distinct = stored(ends.join(paths, "conv_id").select("conv_id", "n_convs", "ends", "keys", "sizes"), "distinct-conversations")

    peeled = stored(map_rows(distinct.repartitionByRange("keys").sortWithinPartitions("keys"), peel_range, NODES), "conversation-nodes")
    rest = map_rows(peeled.where("not finished").coalesce(1), finish_open_nodes, NODES)
    nodes = stored(peeled.where("finished").unionByName(rest), "finished-nodes")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")
    )
