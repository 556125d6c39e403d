"""Repairing the structure of conversations with as few edits as possible.

A well-formed conversation is empty, or an optional system turn and then user and assistant in turns,
ending with the assistant. Every conversation is aligned with that alternating string as in Wagner and
Fischer's edit distance. Counted from their ends, all lengths of the string share their symbols, so one
matrix holds the cost of every length. A first repair, made turn by turn, gives a cost that the best one
can't exceed; cells beyond it are never filled (Ukkonen's band). Of the cheapest lengths, the one whose
edits come first in the alphabet wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonflow.llm.common import Batches, map_rows, rows_of

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: White space at the end of a text, and what a finished text ends with before it.
SPACES = " \t\n\v\f\r"
FINISHED = (".", "!", "?")
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = ("user", "assistant")

#: A turn's role initial and its fault: "blank", "duplicate", "truncated" or none.
Turn = tuple[str, str]

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text.endswith(FINISHED) else "truncated")
        seen.add(turn)
    return found


def unavoidable(turn: Turn) -> int:
    """What a turn costs in any repair."""
    return {"blank": DELETE, "duplicate": DELETE, "truncated": min(TRUNCATED, DELETE)}.get(turn[1], 0)


def simple_repair_cost(turns: list[Turn]) -> int:
    """The cost of a repair made turn by turn: keep what fits, insert a missing turn, else change the role."""
    cost, roles = sum(map(unavoidable, turns)), "".join(initial or "-" for initial, fault in turns if fault not in ("blank", "duplicate"))
    system = roles.startswith("s")
    expected = "u"
    for role in roles[system:]:
        if role in "ua" and role != expected:
            cost += INSERT
            continue
        cost += 0 if role == expected else REROLE
        expected = "a" if expected == "u" else "u"
    return cost + (INSERT if expected == "a" else 2 * INSERT if roles == "s" else 0)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each: Keep, Rerole, Delete, Insert."""
    n, limit = len(turns), simple_repair_cost(turns)
    before = list(accumulate(map(unavoidable, turns), initial=0))
    # costs[k]: the least cost of turning the turns from i on into the last low + k symbols.
    low, costs = 0, list(range(0, limit - before[n] + 1, INSERT))
    edits = [(0, "")] * n + [(0, "I" * len(costs))]
    found = []
    for i in reversed(range(n)):
        initial, fault = turns[i]
        stays = fault not in ("blank", "duplicate")
        extra = TRUNCATED if fault == "truncated" else 0
        if initial == "s" and stays:
            found += [(i * DELETE + extra + cost, i + 1, low + k) for k, cost in enumerate(costs) if (low + k) % 2 == 0 < low + k]
        room, row, letters, k = limit - before[i], [], [], 0
        while True:
            best, letter = (costs[k] + DELETE, "D") if k < len(costs) else (limit + 1, "")
            if row and row[-1] + INSERT < best:
                best, letter = row[-1] + INSERT, "I"
            if stays and 0 < k <= len(costs):
                same = initial == "ua"[(low + k) % 2]
                aligned = costs[k - 1] + extra + (0 if same else REROLE)
                if aligned < best:
                    best, letter = aligned, "K" if same else "R"
            if k > len(costs) and best > room:
                break
            row.append(best)
            letters.append(letter)
            k += 1
        skipped = next((k for k, cost in enumerate(row) if cost <= room), len(row))
        low, costs = low + skipped, row[skipped:]
        edits[i] = (low, "".join(letters[skipped:]))
    found += [(cost, 0, low + k) for k, cost in enumerate(costs) if (low + k) % 2 == 0]
    least = min(found)[0]

    def audit(i: int, left: int) -> str:
        steps = ["D" * (i - 1) + "K"] if i else []
        while i < n or left:
            start, letters = edits[i]
            steps.append(letters[left - start])
            i, left = i + (steps[-1] != "I"), left - (steps[-1] != "D")
        return "".join(steps)

    return least, min(audit(i, left) for cost, i, left in found if cost == least)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    repaired, old = [], iter(turns)
    left = len(edits) - edits.count("D")
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(old)
        if edit != "D":
            repaired.append((role if edit == "K" else ROLES[left % 2], text))
            left -= 1
    return repaired


def repair(conv_id: int, rows: list[tuple]) -> tuple:
    """The result row of one conversation, given its (turn, role, text) rows in order."""
    turns = [(role, text) for _, role, text in rows]
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(list(zip(initials, found)))
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    return conv_id, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, repaired


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its gaps in
    turn numbers, faulty turns by their first fault, illegal pairs of neighbours, and the cheapest repair
    with its ``cost``, its edits (``audit``) and the ``repaired`` turns.

    Turns are taken by number, those without one first; equal numbers by role and text. A null role or
    text counts as empty; so an empty text is a blank turn. Rows without ``conv_id`` belong to no
    conversation and are left out. ``conversations`` may name more ids, which get a row even without turns.
    One conversation at a time is held in memory, with one byte for each cell of its band.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)

    def run(batches: Batches) -> Iterator[tuple]:
        return (repair(conv_id, [row[1:] for row in group]) for conv_id, group in groupby(rows_of(batches), itemgetter(0)))

    # Spark's default order puts nulls first.
    repaired = map_rows(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"), run, REPAIRED, 200)
    if conversations is None:
        return repaired
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = {"audit": F.lit(""), "repaired": F.array().cast(repaired.schema["repaired"].dataType)}
    return ids.join(repaired, "conv_id", "left").select("conv_id", *[F.coalesce(c, none.get(c, F.lit(0).cast("long"))).alias(c) for c in repaired.columns[1:]])
