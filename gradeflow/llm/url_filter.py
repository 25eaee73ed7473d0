"""Filter fetched pages by dated lists of unwanted addresses.

A list is a history of entries: a domain (with all its subdomains) or a single page
is added on one day and may be removed on another.  Each entry's history becomes
validity intervals, and every capture is judged by the entries that were valid when
it was fetched, so a later change of the list doesn't rewrite older decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host in lower case, without user, port and trailing dot."""
    place = F.regexp_extract(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    return F.rtrim(F.regexp_replace(F.regexp_replace(F.lower(place), r"^.*@", ""), r":\d*$", ""), F.lit("."))


def page_of(url: Column) -> Column:
    """Host and path, without query, fragment and trailing slashes."""
    path = F.regexp_extract(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*:)?//[^/?#\\]*([^?#]*)", 1)
    return F.concat(host_of(url), F.rtrim(path, F.lit("/")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``kind``, ``value``, ``valid_from`` and ``valid_to`` (excluded; null: still valid).

    ``entries`` has ``kind`` (``domain`` or ``page``), ``value``, ``listed`` (true:
    added, false: removed) and ``changed_at``.  If both happen at one moment, the
    entry is removed.  Rows with a null count for nothing.
    """
    history = Window.partitionBy("kind", "value").orderBy("changed_at")
    return (
        entries.dropna(subset=["kind", "value", "listed", "changed_at"])
        .groupBy("kind", F.lower("value").alias("value"), "changed_at")
        .agg(F.min("listed").alias("listed"))
        .withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed").select("kind", "value", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with ``blocked``, and the entry (``blocked_by``, ``blocked_since``) that did it.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Of several valid
    entries the longest is named.  A null or unreadable address, or a null time,
    is never blocked.  Repeated rows stay.
    """
    labels = F.split(host_of(F.col("url")), r"\.")
    # Every domain that the host belongs to: a.b.c, b.c and c.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        F.lit("domain").alias("kind"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("value")))
    page = F.array(F.struct(F.lit("page").alias("kind"), F.lower(page_of(F.col("url"))).alias("value")))
    keys = (captures.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
            .select("url", "fetched_at", F.inline(F.concat(domains, page))).where("value <> ''"))
    hits = (
        keys.join(validity_intervals(entries), ["kind", "value"])
        .where((F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
        .groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("value"), "kind", "value", "valid_from")).alias("hit"))
        .select("url", "fetched_at", F.col("hit.value").alias("blocked_by"), F.col("hit.valid_from").alias("blocked_since"))
    )
    return captures.select("page_id", "url", "fetched_at").join(hits, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by", "blocked_since")
