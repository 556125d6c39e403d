"""Personal data in texts, found with Spark's own functions.

Regular expressions propose spans. Validators confirm them: value ranges for IP addresses, digit
counts for phone numbers, the Luhn checksum for payment cards and the mod-97 checksum for bank
accounts (IBAN). A phone number without a country code looks like many other numbers, so its score
also depends on words such as "call" shortly before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonflow.llm.common import documents

# Possessive quantifiers and the conditions on what stands before keep each search linear in the
# length of the text; they don't change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9.-]|\+[0-9]{1,3}[ .-]{0,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[.-][0-9])",
}
#: What always counts as personal data; the others are found beside it.
BASE = ("email", "ip", "card", "phone")
#: Words that make it likelier that a number shortly after them is a phone number.
PHONE_WORDS = r"(?i)\b(?:tel|phone|telephone|call|fax|mobile|cell|whatsapp|telefon|handy|anruf|téléphone|portable|appelez|teléfono|móvil|llame)\b"
CONTEXT = 40
THRESHOLD = 0.6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every second digit is
    doubled and its own digits are added; the sum must end in 0."""
    added = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.when((F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1))).otherwise(F.translate(F.substring(digits, i, F.lit(1)), "0123456789", "0246813579")).cast("int"),
    )
    return added % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an IBAN passes its check: its first four characters moved to the end and letters read
    as 10 to 35, the number leaves remainder 1 by 97."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    rest = F.aggregate(
        F.filter(F.split(moved, ""), lambda c: c != ""),
        F.lit(0),
        lambda r, c: F.when(c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97),
    )
    return rest == 1


def _confirmed(kind: str, match: Column, before: Column) -> Column:
    """Whether a proposed span counts, given the text between it and the one before."""
    digits = _digits(match)
    if kind == "ip":
        return ~match.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return passes_mod_97(match)
    if kind == "local_phone":
        return F.lit(0.4) + F.when(F.right(before, F.lit(CONTEXT)).rlike(PHONE_WORDS), 0.4).otherwise(0.0) >= THRESHOLD
    return F.lit(True)


def _parts(kind: str, text: Column, has_digit: Column) -> Column:
    """The text as (before, match) pairs: what the pattern proposes and what lies between; the last
    pair has no match. Null if a cheaper test shows that there is nothing to find."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    between = F.split(text, PATTERNS[kind], -1)
    likely = text.contains("@") if kind == "email" else has_digit & text.contains("+") if kind == "phone" else has_digit
    return F.when(likely, F.arrays_zip(between.alias("before"), found.alias("match")))


def _spans(kind: str, parts: Column) -> Column:
    """Confirmed spans as ``kind:start:end``, in code points, the end exclusive."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.concat(F.lit(f"{kind}:"), start.cast("string"), F.lit(":"), end.cast("string"))
        counts = F.coalesce(_confirmed(kind, part["match"], part["before"]), F.lit(False)) & part["match"].isNotNull()
        return F.struct(F.coalesce(end, start).alias("at"), F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, begin, step, lambda state: state["spans"])).otherwise(F.array().cast("array<string>"))


def find_personal_data(texts: DataFrame) -> DataFrame:
    """Personal data in each text.

    Returns ``doc_id``; the numbers of e-mail addresses, IP addresses, payment cards and
    international phone numbers (``n_email``, ``n_ip``, ``n_card``, ``n_phone``); ``base_sha256``, a
    digest of their spans; ``spans``, those and the further kinds as ``kind:start:end``, by kind and
    start, joined by commas. Null and empty texts have none. Repeats are searched each; columns other
    than ``doc_id`` and ``text`` are left out.
    """
    whole = texts.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("has_digit", F.col("text").rlike("[0-9]"))
    parts = whole.select("doc_id", *[_parts(kind, F.col("text"), F.col("has_digit")).alias(kind) for kind in PATTERNS])
    spans = parts.select("doc_id", *[_spans(kind, F.col(kind)).alias(kind) for kind in PATTERNS])
    return spans.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(F.array_join(F.concat(*BASE), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*PATTERNS), ",").alias("spans"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind. Of spans that overlap, the first names them all."""
    part = F.transform(spans, lambda s: F.split(s, ":"))
    ordered = F.array_sort(F.transform(part, lambda p: F.struct(p[1].cast("int").alias("start"), (-p[2].cast("int")).alias("end"), p[0].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        shown = F.array_append(state["parts"], F.concat(before, F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], -span["end"]).alias("at"), F.when(span["start"] >= state["at"], shown).otherwise(state["parts"]).alias("parts"))

    return F.aggregate(ordered, begin, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1)))


def mask_personal_data(texts: DataFrame) -> DataFrame:
    """``texts`` with each piece of personal data in ``text`` replaced by its kind in brackets, such as
    ``[EMAIL]``. All kinds are searched in the original text, and what they find is merged where it
    overlaps, so nothing of a span is left. All rows and other columns stay; null texts stay null."""
    text = F.col("row.text")
    rows = texts.select(F.struct(*texts.columns).alias("row")).withColumn("has_digit", text.rlike("[0-9]"))
    parts = rows.select("row", *[_parts(kind, text, F.col("has_digit")).alias(kind) for kind in PATTERNS])
    spans = parts.select("row", F.concat(*[_spans(kind, F.col(kind)) for kind in PATTERNS]).alias("spans"))
    masked = F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text)
    return spans.select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in texts.columns])


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data, to mask it before training."""
    return find_personal_data(documents(spark, tables_dir))
