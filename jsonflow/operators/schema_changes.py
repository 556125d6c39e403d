"""Finding the landings that changed a sender's record layout.

A sender's schema follows from which kinds of value each field path has held. Such a fact (path and kind)
matters only once, when the first landing brings it, and of two landings the earlier one counts. So the
facts of any set of landings can be merged with those of any other, in any order, and a sender's history
is read off its facts without going back to the records.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jsonflow.functions.records import reads_as_object, split_records
from jsonflow.functions.schemas import CORRUPT_COL
from jsonflow.operators.schema_inference import WHOLE_DECIMAL, json_type, read_type

# Python workers get these functions by value; they need nothing of this package.
register_pickle_by_value(sys.modules[__name__])

#: Steps from the record to a value: field names, and NULL for the elements of an array.
Path = tuple[str | None, ...]

FACT = T.StructType([T.StructField("path", T.ArrayType(T.StringType())), T.StructField("kind", T.StringType())])
SENDER = ["producer", "feed"]
FACTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SENDER] + list(FACT) + [T.StructField("landed_at", T.TimestampType()), T.StructField("file_id", T.LongType())]
)
TYPE_NAMES = {bool: "BOOLEAN", int: "BIGINT", float: "DOUBLE", str: "STRING", type(None): "VOID"}
MICROS_PER_HOUR = 3_600_000_000


@F.udf(returnType=T.ArrayType(FACT), useArrow=True)
def _facts(schema: str, record: str | None) -> list[tuple[Path, str]]:
    """Every field path of a JSON object with the kind of its value, from its variant schema, or from the
    ``record`` if given. Nulls, empty objects and arrays, and values made only of these tell nothing."""
    found, left = set(), [(read_type(schema, 0)[0] if record is None else json.loads(record), (), ())]
    while left:
        value, path, above = left.pop()
        if isinstance(value, (dict, list)):
            above = (*above, (path, "struct" if isinstance(value, dict) else "array")) if path else above
            left += [(v, (*path, name), above) for name, v in (value.items() if isinstance(value, dict) else ((None, v) for v in value))]
        elif (name := value if record is None else TYPE_NAMES[type(value)]) != "VOID":
            found.update(above, [(path, json_type(name))])
    return [(list(path), kind) for path, kind in found]


def schema_facts(lines: DataFrame) -> DataFrame:
    """The facts of landed ``lines`` per sender, each with the earliest landing that has it.

    Records of one variant schema are merged before Python sees them. Only where an array mixes types does
    that schema say too little, so there the record itself is read. Repeated keys in variants have to be
    allowed (:func:`jsonflow.operators.schema_inference.repeated_keys_allowed`).
    """
    records = split_records(lines.select(*SENDER, "landed_at", "file_id", "value")).where(reads_as_object(F.col("record")))
    found = F.from_json(F.regexp_replace("record", WHOLE_DECIMAL, "$1.5"), "variant")
    typed = records.select(*SENDER, "landed_at", "file_id", found.alias("v")).withColumn("schema", F.schema_of_variant("v"))
    mixed = F.when(F.col("schema").contains("VARIANT"), F.to_json("v")).alias("mixed")
    shapes = typed.groupBy(*SENDER, "schema", mixed).agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    facts = shapes.select(*SENDER, "first", F.inline(_facts("schema", "mixed"))).where(F.col("path")[0] != CORRUPT_COL)
    return facts.groupBy(*SENDER, "path", "kind").agg(F.min("first").alias("first")).select(*SENDER, "path", "kind", "first.*")


class Layout:
    """The fields of a sender's records, as known so far."""

    def __init__(self) -> None:
        self.kinds: dict[Path, set[str]] = defaultdict(set)
        self.types: dict[Path, str] = {}

    def type_of(self, path: Path) -> str:
        kinds = self.kinds[path]
        if kinds == {"array"}:
            return f"array<{self.type_of((*path, None))}>"
        return next(iter(kinds)) if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"

    def add(self, facts: list[tuple[Path, str]]) -> tuple[set[str], set[str]]:
        """The dotted paths that these facts add, and those whose type they change. A field whose values
        disagree is a string, and has no fields below."""
        for path, kind in facts:
            self.kinds[path].add(kind)
        added, retyped = set(), set()
        for path in {path[: max(i for i, step in enumerate(path) if step is not None) + 1] for path, _ in facts}:
            if all(len(self.kinds[path[:i]]) == 1 for i in range(1, len(path))):
                before, now = self.types.get(path), self.type_of(path)
                if before != now:
                    (added if before is None else retyped).add(".".join(step for step in path if step is not None))
                self.types[path] = now
        return added, retyped


def _hourly_changes(facts: pd.DataFrame) -> Iterator[tuple]:
    """(hour, file_id, landed_at, n_changes, new_fields, retyped_fields) of one sender; times in microseconds."""
    layout, hours = Layout(), {}
    for (landed_at, file_id), landing in facts.groupby(["landed_us", "file_id"], sort=True):
        first = not layout.types
        added, retyped = layout.add([(tuple(path), kind) for path, kind in zip(landing["path"], landing["kind"])])
        if (added or retyped) and not first:
            row = hours.setdefault(landed_at - landed_at % MICROS_PER_HOUR, [file_id, landed_at, 0, set(), set()])
            row[2] += 1
            row[3] |= added
            row[4] |= retyped
    for hour, (file_id, landed_at, n, added, retyped) in hours.items():
        yield hour, file_id, landed_at, n, *(sorted(paths, key=str.encode) for paths in (added, retyped))


def changes_by_hour(facts: DataFrame) -> DataFrame:
    """Per sender and UTC hour with a change of layout: the first landing that made one, how many did, and
    the field paths added and retyped. ``facts`` may hold a fact more than once; the earliest counts. A
    sender's first landing with any field sets the layout and is no change. One sender's facts, which grow
    with its distinct fields only, are read in one task."""

    def of_sender(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *row) for row in _hourly_changes(rows)], columns=columns)

    schema = "producer string, feed string, hour_us long, file_id long, landed_us long, n_changes long, new_fields array<string>, retyped_fields array<string>"
    columns = [field.split()[0] for field in schema.split(", ")]
    first = facts.groupBy(*SENDER, "path", "kind").agg(F.min(F.struct(F.unix_micros("landed_at").alias("landed_us"), "file_id")).alias("first"))
    found = first.select(*SENDER, "path", "kind", "first.*").groupBy(*SENDER).applyInPandas(of_sender, schema)
    times = {"hour": F.timestamp_micros("hour_us"), "landed_at": F.timestamp_micros("landed_us")}
    return found.withColumns(times).select(*SENDER, "hour", "file_id", "landed_at", "n_changes", "new_fields", "retyped_fields")
