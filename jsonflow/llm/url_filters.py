"""URL filtering by dated lists, judged as of the time each page was fetched.

Filter lists change: sites are added, removed and added again. Each dated change opens a validity
interval that the next change of the same entry closes. A capture is judged by the entries whose
interval holds its fetch time, so that a crawl of last year is filtered by what was known then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without a final dot; empty if it has none."""
    return F.lower(F.regexp_replace(F.regexp_extract(url, AUTHORITY, 1), r"\.$", ""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each list entry was active, from dated changes.

    ``changes`` has ``list_name``, ``entry`` (a host, which stands for its subdomains too, or a host and
    the start of a path), ``allows`` (true for exceptions), ``action`` ("add" or "remove") and
    ``changed_at``. Returns ``list_name``, ``entry``, ``allows``, ``active_from`` and ``active_to``
    (exclusive, null while active). Of changes of one entry at one time, a removal wins. Changes
    without an entry, an action or a time count for nothing.
    """
    known = changes.where(F.col("entry").isNotNull() & F.col("action").isNotNull() & F.col("changed_at").isNotNull())
    key = ["list_name", "entry", "allows"]
    states = known.select("list_name", F.lower("entry").alias("entry"), F.coalesce("allows", F.lit(False)).alias("allows"), "action", "changed_at")
    states = states.groupBy(*key, "changed_at").agg(F.max(F.col("action") == "remove").alias("removed"))
    until = F.lead("changed_at").over(Window.partitionBy(*key).orderBy("changed_at"))
    return states.withColumn("active_to", until).where(~F.col("removed")).select(*key, F.col("changed_at").alias("active_from"), "active_to")


def _entries_that_match(host: Column, url: Column) -> Column:
    """Every list entry that would match: the host and its parent domains, and the host with each
    leading part of its path."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_replace(F.regexp_replace(url, AUTHORITY + r"(?::[0-9]*)?", ""), r"[?#].*$", "")
    steps = F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    below = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.array_distinct(F.concat(parents, F.coalesce(below, F.array().cast("array<string>"))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Which captures the lists block at their fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; for ``changes`` see
    :func:`validity_intervals`. Returns those columns with ``host``, ``blocked``, and the ``list_name`` and
    ``entry`` that decided: the longest active entry that matches, an exception before a block of the
    same length. Captures without a URL, a host or a fetch time match nothing and aren't blocked.
    Captures that are equal in all three columns are returned once.

    The join is on the entry, so a busy host is a key that Spark can split. Each capture then keeps
    the best match by a maximum, which every task takes before rows are moved.
    """
    parsed = captures.select("page_id", "url", "fetched_at", url_host(F.coalesce("url", F.lit(""))).alias("host"))
    wanted = parsed.withColumn("wanted", F.explode(_entries_that_match(F.col("host"), F.coalesce("url", F.lit("")))))
    active = validity_intervals(changes)
    during = (F.col("wanted") == F.col("entry")) & (F.col("fetched_at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("fetched_at") < F.col("active_to")))
    found = wanted.join(active, during, "left")
    match = F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("length"), "allows", "list_name", "entry"))
    best = found.groupBy("page_id", "url", "fetched_at", "host").agg(F.max(match).alias("best"))
    blocked = F.coalesce(~F.col("best.allows"), F.lit(False))
    return best.select("page_id", "url", "fetched_at", "host", blocked.alias("blocked"), "best.list_name", "best.entry")
