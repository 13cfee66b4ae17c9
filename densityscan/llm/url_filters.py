"""Captured pages checked against block lists as they stood when each page was fetched.

Lists change: an entry is added on one day and may be removed on another. These
dated entries become intervals of validity, and every capture is joined with
the intervals that hold its host, a parent domain or a path prefix and contain
its fetch time. Re-evaluating an old crawl therefore gives the same answer as on
the day it was made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\[\]]+|\[[^\]]*\])(?::[0-9]*)?([^?#]*)"


def url_keys(url: Column) -> Column:
    """Everything a list may name a URL by: its host, the domains above it, and the host with each path prefix.

    Scheme, user, port, query and fragment don't count, nor does the case of
    the host. A URL without a host has no keys.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, f"(?i){_PARTS}", 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = F.array_remove(F.split(F.regexp_extract(url, f"(?i){_PARTS}", 2), "/"), "")
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, pattern, valid_from, valid_to`` from dated entries ``list, pattern, at, listed``.

    ``listed`` is true where the entry was added and false where it was
    removed. ``valid_to`` is exclusive, and null while an entry still stands. Of
    two changes at the same time the removal counts. Rows with a null are ignored.
    """
    changes = Window.partitionBy("list", "pattern").orderBy("at", F.desc("listed"))
    return (
        entries.dropna(subset=["list", "pattern", "at", "listed"])
        .select("list", "pattern", "at", "listed")
        .distinct()
        .withColumn("valid_to", F.lead("at").over(changes))
        .where(F.col("listed") & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
        .select("list", "pattern", F.col("at").alias("valid_from"), "valid_to")
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, page_id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at"
) -> DataFrame:
    """``page_id, url, fetched_at, blocked, lists`` for every capture.

    ``lists`` names, in order, the lists with an entry for the capture at its
    fetch time. A capture with a null URL or time, or without a host, is on no
    list. Repeated rows stay; other columns are ignored; without entries
    nothing is blocked.
    """
    own = ["page_id", "url", "fetched_at"]
    rows = captures.select(*[F.col(c).alias(o) for c, o in zip((page_id, url, fetched_at), own, strict=True)])
    keyed = rows.groupBy(*own).agg(F.count("*").alias("copies")).select(
        *own, "copies", F.explode_outer(url_keys(F.col("url"))).alias("pattern")
    )
    at = F.col("fetched_at")
    active = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    intervals = validity_intervals(entries).withColumnRenamed("pattern", "named")
    lists = (
        keyed.join(intervals, (F.col("pattern") == F.col("named")) & active, "left")
        .groupBy(*own, "copies")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    return lists.select(
        *own,
        (F.size("lists") > 0).alias("blocked"),
        "lists",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
