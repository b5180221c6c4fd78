"""URL filter lists as they stood when each page was fetched.

List entries are dated: a domain or a path below it is listed at some time and may be delisted and
listed again later. Entries become validity intervals, and an as-of join evaluates every capture
against the entries active at its fetch time, so a page isn't judged by a later list. Captures meet
only the entries for their own host, its parent domains and the folders of their own path. A domain that
most captures share is matched in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.lookup import look_up


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, category, valid_from, valid_to)`` from ``(pattern, category, listed, since)``.

    An entry holds from ``since`` until the pattern's next entry (``valid_to`` is NULL for the
    last); ``listed`` false ends a listing. Of entries with the same pattern and time one counts:
    a listing before a delisting, then the smallest category. Patterns are lower-cased; entries
    without pattern, time or ``listed`` are ignored.
    """
    dated = (
        entries.select(F.lower("pattern").alias("pattern"), "category", "listed", "since")
        .where(F.col("pattern").isNotNull() & F.col("since").isNotNull() & F.col("listed").isNotNull())
        .groupBy("pattern", "since")
        .agg(F.min(F.struct((~F.col("listed")).alias("off"), "category")).alias("entry"))
    )
    following = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return dated.withColumn("valid_to", following).where(~F.col("entry.off")).select(
        "pattern", F.col("entry.category").alias("category"), F.col("since").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """Everything a list could name to hit a URL: its host, the host's parent domains, and the host
    with each leading part of the path. Lower-cased; NULL for text that isn't a URL with a host."""
    parts = F.regexp_extract_all(
        F.lower(url), F.lit(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"), F.lit(1))
    host = F.rtrim(F.try_element_at(parts, F.lit(1)), F.lit("."))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda x: x != "")
    prefixes = F.transform(folders, lambda _, i: F.concat(
        host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/")))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(parents, prefixes)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures (url, fetched_at, ...)`` with ``blocked``, ``pattern`` and ``category``, replacing
    columns of these names.

    ``pattern`` is the longest active one that hits the URL (ties: the first in order). A capture
    without host or fetch time is hit by nothing and isn't blocked. Repeated captures all stay.
    """
    seen = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).distinct()
    active = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    hits = (
        seen.withColumn("pattern", F.explode(url_patterns(F.col("_url"))))
        .transform(look_up, validity_intervals(entries), ["pattern"], "_url").where(active)
        .groupBy("_url", "_at")
        .agg(F.min(F.struct((-F.length("pattern")).alias("order"), "pattern", "category")).alias("_hit"))
    )
    rest = [c for c in captures.columns if c not in ("blocked", "pattern", "category")]
    return captures.join(
        hits, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left"
    ).select(*rest, F.col("_hit").isNotNull().alias("blocked"),
             F.col("_hit.pattern").alias("pattern"), F.col("_hit.category").alias("category"))
