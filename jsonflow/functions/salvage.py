"""Reading the longest valid start of a JSON text that is cut off or broken further on.

The text is read leniently, as the record parse does (single quotes pass, repeated keys too), up to its end
or the first character that JSON doesn't allow there. Members read whole by then are kept, and the rest is
closed, so that the ordinary parse can read it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers get these functions by value; they need nothing of this package.
register_pickle_by_value(sys.modules[__name__])

SALVAGED = T.StructType([T.StructField("elem", T.IntegerType()), T.StructField("record", T.StringType()), T.StructField("is_whole", T.BooleanType())])
SPACE = r"[ \t\r\n]*"
ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
STRING = "|".join(rf"{q}[^{q}\\\x00-\x1f]*(?:{ESCAPE}[^{q}\\\x00-\x1f]*)*{q}" for q in "\"'")
#: A number or literal counts only if something after it shows that it is whole.
LITERAL = r"(?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|NaN|[+-]?Infinity|[+-]INF)(?=[ \t\r\n,\]}])"
SCALAR = re.compile(f"{STRING}|{LITERAL}")
KEY = re.compile(f"{SPACE}(?:{STRING}){SPACE}:{SPACE}")
BLANK = re.compile(SPACE)


def value_end(text: str, at: int) -> int | None:
    """Where the value that starts at ``at`` ends, or None if it isn't whole."""
    open_brackets: list[str] = []
    while True:
        if text[at : at + 1] in ("{", "["):
            open_brackets.append("}" if text[at] == "{" else "]")
            at = BLANK.match(text, at + 1).end()
            opened = text[at : at + 1] != open_brackets[-1]
        else:
            scalar = SCALAR.match(text, at)
            if not scalar:
                return None
            at, opened = scalar.end(), False
        while not opened and open_brackets:
            at = BLANK.match(text, at).end()
            if text[at : at + 1] == open_brackets[-1]:
                open_brackets.pop()
            elif text[at : at + 1] == ",":
                opened = True
            else:
                return None
            at += 1
        if not open_brackets:
            return at
        if open_brackets[-1] == "}":
            key = KEY.match(text, at)
            if not key:
                return None
            at = key.end()
        else:
            at = BLANK.match(text, at).end()


def readable_object(text: str, start: int) -> tuple[str, int | None]:
    """The whole members of the object that starts at ``start``, as an object, and where it ends, if it does."""
    at = whole = start + 1
    while key := KEY.match(text, at):
        end = value_end(text, key.end())
        if end is None:
            break
        whole, at = end, BLANK.match(text, end).end()
        if text[at : at + 1] == "}":
            return text[start : at + 1], at + 1
        if text[at : at + 1] != ",":
            break
        at += 1
    empty = BLANK.match(text, start + 1).end()
    if text[empty : empty + 1] == "}":
        return "{}", empty + 1
    return text[start:whole] + "}", None


def readable_records(text: str) -> Iterator[tuple[int, str, bool]]:
    """(index, JSON text, whether its end was read) of the outer object, or of each object in an outer array."""
    at = BLANK.match(text).end()
    if text[at : at + 1] == "{":
        record, end = readable_object(text, at)
        yield 0, record, end is not None
    elif text[at : at + 1] == "[":
        index, end = 0, at
        while end is not None and (index == 0 or text[end : end + 1] == ","):
            at = BLANK.match(text, end + 1).end()
            if text[at : at + 1] == "{":
                record, end = readable_object(text, at)
                yield index, record, end is not None
            else:
                end = value_end(text, at)
            end = None if end is None else BLANK.match(text, end).end()
            index += 1


@F.udf(returnType=T.ArrayType(SALVAGED), useArrow=True)
def salvaged_records(text: str | None) -> list[tuple[int, str, bool]]:
    """What :func:`readable_records` finds in a column of texts. Only broken texts need it, so it sees few rows."""
    return list(readable_records(text or ""))
