"""URL filters whose lists change over time.

List entries are dated: a host is listed on one day and may be dropped on a later one. The entries
become intervals of validity, and every capture is judged by the intervals that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .expressions import let

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def url_host(url: Column) -> Column:
    """The lower-case host of a URL; empty where there is none."""
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1)), F.lit("."))


def parent_hosts(host: Column) -> Column:
    """A host and all domains above it, the longest first."""
    return let(F.split(host, r"\."), lambda parts: F.transform(
        parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), ".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list_name, host, listed, changed_at) into intervals of validity.

    ``listed`` tells whether the host is on the list from ``changed_at`` on. Returns list_name,
    host, valid_from and valid_until (exclusive, null while it is still listed). Of several changes at one
    moment dropping the host wins. Entries without host, time or ``listed`` are ignored.
    """
    known = entries.where("host IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
    changes = known.groupBy("list_name", F.lower("host").alias("host"), "changed_at").agg(F.min("listed").alias("listed"))
    following = Window.partitionBy("list_name", "host").orderBy("changed_at")
    return changes.withColumn("valid_until", F.lead("changed_at").over(following)).where("listed").select(
        "list_name", "host", F.col("changed_at").alias("valid_from"), "valid_until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (page_id, url, fetched_at) by the entries that held when it was fetched.

    An entry covers its host and all hosts below it. Returns one row per capture: page_id, url,
    host, fetched_at, blocked, and list_name, listed_host and valid_from of the most specific entry
    (the latest, then the first list by name, on ties). Captures without a host or a time aren't
    blocked. Repeated captures are kept, and other columns are ignored.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", url_host(F.col("url")).alias("host"), "fetched_at")
    wanted = rows.withColumn("part", F.explode(parent_hosts(F.col("host"))))
    intervals = validity_intervals(entries).withColumnRenamed("host", "listed_host")
    held = (F.col("part") == F.col("listed_host")) & (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    entry = F.when(F.col("listed_host").isNotNull(), F.struct(
        -F.length("listed_host"), -F.unix_micros(F.col("valid_from").cast("timestamp")), "list_name", "listed_host", "valid_from"))
    return wanted.join(intervals, held, "left").groupBy(*rows.columns).agg(F.min(entry).alias("entry")).select(
        "page_id", "url", "host", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
        "entry.list_name", "entry.listed_host", "entry.valid_from")
