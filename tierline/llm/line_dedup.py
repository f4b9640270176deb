"""Removal of boilerplate lines: lines that a large share of a site's pages carry.

For each site, the pages that contain a line are divided by all pages of the site. A line
whose share exceeds ``max_ratio`` on at least ``min_pages`` pages is boilerplate there, and
every page of the site loses it. Pages of a site with the same text count as one page, so
a page that was crawled many times does not make its own lines boilerplate.

Lines are compared without blanks at their ends; empty lines stay. Null texts stay null, a
null site is a site of its own, repeated rows are each kept, and a text that was all
boilerplate becomes empty.

A site can't have many boilerplate lines: with ``max_ratio`` 0.05 at most 20 times the lines
of its average page. So they travel as one array for each site, and the texts themselves are
only shuffled when there are too many sites to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import broadcast_if_small, saved


def _line_hash(line: Column) -> Column:
    """A line's hash; null for an empty line."""
    bare = F.trim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Each site's boilerplate as an array of line hashes: columns ``_site`` and ``_boilerplate``."""
    lines = F.array_compact(F.array_distinct(F.transform(F.split(F.col(f"`{text}`"), "\n"), _line_hash)))
    pages = (
        docs.filter(F.col(f"`{text}`").isNotNull())
        .select(F.xxhash64(f"`{site}`").alias("_site"), F.xxhash64(f"`{text}`").alias("_page"), lines.alias("_lines"))
        .dropDuplicates(["_site", "_page"])
    )
    totals = pages.groupBy("_site").agg(F.count("*").alias("_pages"))
    found = pages.select("_site", F.explode("_lines").alias("_line")).groupBy("_site", "_line").agg(F.count("*").alias("_with"))
    return (
        found.filter(F.col("_with") >= min_pages).join(totals, "_site")
        .filter(F.col("_with") > max_ratio * F.col("_pages"))
        .groupBy("_site").agg(F.collect_list("_line").alias("_boilerplate"))
    )


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text`` and their number in ``dropped_lines``."""
    docs = docs.drop("dropped_lines")
    known = broadcast_if_small(saved(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate"), 50_000)
    kept = F.filter("_split", lambda line: ~F.coalesce(F.array_contains("_boilerplate", _line_hash(line)), F.lit(False)))
    joined = (
        docs.withColumn("_site", F.xxhash64(f"`{site}`")).join(known, "_site", "left")
        .withColumn("_split", F.when(F.col("_boilerplate").isNotNull(), F.split(F.col(f"`{text}`"), "\n")))
        .withColumn("_kept", kept)
    )
    dropped = F.coalesce(F.size("_split") - F.size("_kept"), F.lit(0))
    return joined.withColumn("dropped_lines", F.when(F.col("_split").isNull(), 0).otherwise(dropped)).select(
        *[F.when(F.col("dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col(f"`{text}`")).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns],
        "dropped_lines",
    )
