"""Boilerplate lines, found by how many of a site's pages carry them.

Menus, footers and notices recur across one site's pages but rarely across
sites, so a line's frequency counts relative to its own host.  Exact copies of
a page count as one page: a page that was crawled a thousand times is for the
duplicate filters, and its lines aren't boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.settle import settle


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a leading ``www.`` or ``m.``."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", "")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Lines that differ only in outer white space or ASCII case are one line."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def line_frequency(docs: DataFrame, host: Column, text: str = "text") -> DataFrame:
    """(``host``, ``line``, ``with_line``, ``pages``) per host and distinct line.

    ``line`` is a 64-bit hash of the trimmed, lower-cased line, ``with_line``
    the host's distinct pages that carry it, and ``pages`` all its distinct
    pages.  Blank lines, whatever white space they hold, are left out, and so always stay.  Counts are summed map-side first, so a
    host with a large share of all pages costs one partial row per task and line.
    """
    pages = docs.select(host.alias("host"), F.xxhash64(text).alias("page"), F.array_remove(F.array_distinct(
        F.transform(_lines(F.col(text)), _key)), _key(F.lit(""))).alias("lines"))
    once = settle(pages.groupBy("host", "page").agg(F.any_value("lines").alias("lines")), "page-lines")
    totals = once.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = once.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("with_line"))
    return counts.where("with_line > 1").join(totals, "host")


def drop_boilerplate(docs: DataFrame, host: Column, text: str = "text", max_ratio: float = 0.1,
                     min_pages: int = 5) -> DataFrame:
    """``docs`` with the lines removed that over ``max_ratio`` of their host's pages carry.

    A line must be on at least ``min_pages`` distinct pages, so small hosts keep
    their lines.  The other lines stay as they are and in order; a page of
    nothing but boilerplate ends up empty.  Pages without a host, and null
    texts, stay unchanged.

    A host has at most (lines per page / ``max_ratio``) such lines, so they
    travel as one array per host.
    """
    frequent = line_frequency(docs, host, text).where(
        (F.col("with_line") > max_ratio * F.col("pages")) & (F.col("with_line") >= min_pages))
    by_host = settle(frequent.groupBy(F.col("host").alias("_host")).agg(
        F.collect_set("line").alias("_boilerplate")), "boilerplate")
    kept = F.filter(_lines(F.col(text)), lambda x: ~F.array_contains("_boilerplate", _key(x)))
    return docs.join(by_host, host == F.col("_host"), "left").withColumn(
        text, F.when(F.col("_boilerplate").isNull() | F.col(text).isNull(), F.col(text))
        .otherwise(F.array_join(kept, "\n"))).drop("_host", "_boilerplate")
