"""Reading broken JSON lines up to their fault. All lines are made up, and broken on purpose."""

import json

import pytest

from jsonflow.functions.salvage import readable_records
from jsonflow.functions.schemas import PERSON_SCHEMA
from jsonflow.plans import recovery

WHOLE = '{ "name" : "A \\"b\\" \\u00e9", \'job\': "x,}]", "n": -1.5e3 , "dob":null,"more":{"a":[1,{"b":[]}]},"appointments":[{"name":"Vet"},{}], "city":"Ö"}'
#: Each member's name, and where in WHOLE the last character it needs ends.
ENDS = {name: WHOLE.index(last) + len(last) for name, last in {
    "name": 'u00e9"', "job": 'x,}]"', "n": "-1.5e3 ", "dob": "null,", "more": "[]}]}", "appointments": "{}]", "city": 'Ö"',
}.items()}


@pytest.mark.parametrize("before,after,elem", [("", "", 0), ('[1, {"name":"first"} , ', ", 2]", 2)])
def test_a_record_cut_at_every_position_keeps_its_whole_members(before, after, elem):
    for cut in range(1, len(WHOLE) + 1):
        found = {i: (json.loads(text.replace("'", '"')), whole) for i, text, whole in readable_records(before + WHOLE[:cut])}
        members, whole = found.pop(elem)
        assert list(members) == [name for name, end in ENDS.items() if end <= cut], WHOLE[:cut]
        assert whole == (cut == len(WHOLE))
        assert found == ({1: ({"name": "first"}, True)} if elem else {})
    assert [whole for *_, whole in readable_records(before + WHOLE + after)] == [True] * (elem or 1)


@pytest.mark.parametrize("line,want", [
    ('{"a":1,}', [(0, '{"a":1}', False)]),
    ('{"a":1 "b":2}', [(0, '{"a":1}', False)]),
    ('{"a":01}', [(0, "{}", False)]),
    ('{"a":"tab\t"}', [(0, "{}", False)]),
    ("{}", [(0, "{}", True)]),
    ("{ } x", [(0, "{}", True)]),
    ("[[{}], {", [(1, "{}", False)]),
    ("[,{}]", []),
    ("", []), ("junk", []), ("12", []), ("[", []), ("[1,2]", []),
    ("{" * 5000, [(0, "{}", False)]),
    ('{"a":' + "[" * 5000, [(0, "{}", False)]),
])
def test_readable_starts(line, want):
    assert list(readable_records(line)) == want


def test_salvaged_people(spark):
    rows = [(1, '{"name":"a","dob":19700101,"appointments":"bad","job":"cut o'), (2, "junk"), (3, None), (4, '{"other":1,'), (5, '[{"name":"b"},{"city":"c"},3]'), (1, '{"name":"a"')]
    got = recovery.salvage(spark.createDataFrame(rows, "line_id long, _corrupt_record string"), PERSON_SCHEMA)
    assert sorted(((r.line_id, r.elem, r.name, r.city, r.dob, r.appointments, r.is_whole) for r in got.collect()), key=repr) == [
        (1, 0, "a", None, "19700101", None, False),
        (1, 0, "a", None, None, None, False),
        (5, 0, "b", None, None, None, True),
        (5, 1, None, "c", None, None, True),
    ]
    assert {r.raw_line for r in got.collect()} == {rows[i][1] for i in (0, 4, 5)}
