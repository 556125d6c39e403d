"""Changes of record layout per sender and hour, on made-up landings."""

import datetime as dt
import os

import pytest

from jsonflow.operators.schema_changes import Layout

BASE = dt.datetime(2026, 3, 1)

#: Minutes after BASE, lines and what they change; None where nothing is to be reported.
LANDINGS = [
    (0, ["junk", "{}", '{"a":null,"b":[{}],"c":{"d":[]}}'], None),
    (1, ['{"a":1,"s":{"x":1}}'], None),  # the first fields
    (2, ["{'a':2}", '{"a":3,"a":4} trailing'], None),
    (10, ['{"a":2.0}'], ([], ["a"])),
    (20, ['[{"a":1,"n":"x"},{"s":{"y":[[1],null,[{}]]}}]'], (["n", "s.y"], [])),
    (59, ['{"s":{"y":[[1.5]]}}'], ([], ["s.y"])),
    (61, ['{"s":[1]}'], ([], ["s"])),  # a string from now on, without fields
    (62, ['{"s":{"x":"text","z":1}}', '{"_corrupt_record":"x"}'], None),
    (200, ['{"l":[{"name":"v"},{},null],"é":true,"Z":1}'], (["Z", "l", "l.name", "é"], [])),
    (201, ['{"l":[{"name":5}]}'], None),  # numbers among texts are read as text
]


def test_layout_types():
    layout = Layout()
    assert layout.add([(("a",), "array"), (("a", None), "struct"), (("a", None, "b"), "bigint")]) == ({"a", "a.b"}, set())
    assert layout.add([(("a", None, "b"), "string"), (("a", None), "struct")]) == (set(), {"a.b"})
    assert layout.add([(("a", None), "bigint")]) == (set(), {"a"}) and layout.types[("a",)] == "array<string>"
    assert layout.add([(("a", None, "c"), "bigint")]) == (set(), set())
