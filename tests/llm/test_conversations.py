"""Conversation repair and prefix trees against brute-force versions. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from itertools import product

from jsonflow.llm import conversation_repair, conversation_tree


def all_edits(turns):
    """Every repair of (role initial, fault) turns that yields a legal conversation with at most two inserted
    turns in a row, as (cost, edits)."""
    found = []

    def go(i, roles, cost, edits, inserted):
        if i == len(turns):
            rest = roles[1:] if roles[:1] == "s" else roles
            if not roles or (rest and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2)):
                found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, edits + "I", inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, roles, cost + 4, edits + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                go(i + 1, roles + role, cost + extra, edits + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + extra + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return found


def test_cheapest_edits_equal_those_of_all_repairs():
    kinds = [("u", ""), ("a", ""), ("s", ""), ("t", ""), (" ", ""), ("u", "truncated"), ("a", "blank"), ("s", "truncated")]
    for turns in [list(t) for n in range(3) for t in product(kinds, repeat=n)] + [random.Random(i).choices(kinds, k=3) for i in range(40)]:
        assert conversation_repair.cheapest_edits(turns) == min(all_edits(turns)), turns


def test_long_conversations_are_repaired_within_their_band():
    rng = random.Random(3)
    turns = [("ua"[i % 2], "truncated" if rng.random() < 0.1 else "") for i in range(600) if rng.random() > 0.05]
    cost, edits = conversation_repair.cheapest_edits(turns)
    assert cost <= conversation_repair.simple_repair_cost(turns)
    roles = conversation_repair.apply_edits([({"u": "user", "a": "assistant"}[r], "x") for r, _ in turns], edits)
    assert [r for r, _ in roles] == ["user", "assistant"] * (len(roles) // 2)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."),
        (2, 5, "user", "cut off"), (2, 9, "assistant", " \n"),
        (3, None, None, None), (None, 1, "user", "nobody's."), (5, 0, "system", "Be brief."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (5,), (5,)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(turns, ids).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1].duplicate, got[1].illegal, got[1].audit, got[1].cost) == (1, 1, "KKD", 4)
    assert (got[2].gaps, got[2].blank, got[2].truncated, got[2].audit, got[2].cost) == (3, 1, 1, "DD", 8)
    assert (got[3].gaps, got[3].blank, got[3].audit, got[3].repaired) == (0, 1, "D", [])
    assert (got[4].cost, got[4].audit, got[4].repaired) == (0, "", [])
    assert (got[5].cost, got[5].audit) == (4, "D")
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def brute_force_tree(conversations):
    """Nodes of {conv_id: turns}, each found from the list of its members."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows, inner = [], {node[:-1] for node in members if node}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(n not in inner for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.append((ids[0], len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_tree_equals_brute_force(spark):
    rng = random.Random(5)
    texts = ["", "é", "a b", "long " * 50]
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 3, 5]))] for i in range(150)}
    conversations[200] = conversations[201] = [("user", str(i)) for i in range(60)]
    rows = [(i, t, role or None, text or None) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's")], "conv_id long, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    small_batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = sorted(map(tuple, conversation_tree.conversation_tree(turns, ids).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", small_batches)
    assert got == brute_force_tree(conversations)
    assert conversation_tree.conversation_tree(turns.limit(0)).count() == 0
