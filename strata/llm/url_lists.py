"""Checking fetched URLs against lists whose entries come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.session import materialize


def listing_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the intervals in which they hold.

    ``entries`` has ``list``, ``pattern``, ``action`` (``add`` or ``remove``) and ``dated``. An addition holds from its
    date until the next entry for the same pattern, or for good; at equal dates a removal counts last. Rows with a NULL
    in a column and exact repeats have no effect.
    """
    order = Window.partitionBy("list", "pattern").orderBy("dated", "action")
    clean = entries.select("list", F.lower(F.trim("pattern")).alias("pattern"), "action", "dated").dropna().distinct()
    return clean.withColumn("until", F.lead("dated").over(order)).where(
        "action = 'add' AND (until IS NULL OR until > dated)").select("list", "pattern", F.col("dated").alias("since"), "until")


def url_patterns(url) -> F.Column:
    """All patterns that would list a URL: its host, the domains above that, and the host with each leading part of the path."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)), F.lit("."))
    path = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^?#]*)", 1))
    labels, parts = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda part: part != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    folders = F.transform(parts, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, folders)))


def check_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which captures were listed when they were fetched.

    ``captures`` has ``url`` and ``fetched_at`` besides any other columns; ``entries`` as in ``listing_intervals``, with
    patterns such as ``example.com`` (that host and all below it) or ``example.com/a/b`` (that path and all below it).
    Returns the captures with ``lists``, the sorted names of the lists that held then, and ``listed``. A capture without
    URL, host or time is not listed. Rows stay as they are, repeats included.

    Each distinct URL and time is looked up once: its patterns meet the intervals by equality and by time.
    """
    intervals = materialize(listing_intervals(entries), "intervals")
    lookups = captures.select("url", "fetched_at").dropna().distinct()
    asked = lookups.select("url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    held = asked.join(intervals, "pattern").where("since <= fetched_at AND (until IS NULL OR fetched_at < until)")
    found = materialize(held.groupBy("url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")), "listed")
    return captures.join(found, ["url", "fetched_at"], "left").select(
        *[captures[name] for name in captures.columns if name not in ("lists", "listed")],
        F.coalesce(found["lists"], F.array().cast("array<string>")).alias("lists"),
        found["lists"].isNotNull().alias("listed"))
