"""Analytics over SCD2 history tables and raw change feeds.

Windows here are partitioned by the entity key (order id), so each order's versions are
processed together after one hash shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import strip_spaces
from tierline.functions.times import seconds_between
from tierline.operators.cdc import END, START, as_of


def versions_as_of(history: DataFrame, at, columns: Sequence[str]) -> DataFrame:
    """Each entity as it stood at instant ``at``; entities first seen later are absent."""
    return as_of(history, at).select(*columns, START)


def history_check(history: DataFrame, key: str = "order_id") -> DataFrame:
    """Per key: version count, first and open start, open versions and broken links.

    A link is broken when a version other than the last has an end different from the
    next version's start, or when a version ends at or before its start.
    """
    w = Window.partitionBy(key).orderBy(F.col(START))
    nxt = F.lead(F.col(START)).over(w)
    flagged = history.select(
        key,
        START,
        END,
        nxt.alias("_next_start"),
    ).withColumn(
        "_broken",
        (F.col("_next_start").isNotNull() & (F.col(END).isNull() | (F.col(END) != F.col("_next_start"))))
        | (F.col(END).isNotNull() & (F.col(END) <= F.col(START))),
    )
    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(START).alias("first_start"),
        F.max(F.when(F.col(END).isNull(), F.col(START))).alias("current_start"),
        F.count_if(F.col(END).isNull()).alias("open_versions"),
        F.count_if(F.col("_broken")).alias("broken_links"),
    )


def status_transitions(history: DataFrame, key: str = "order_id", status: str = "order_status") -> DataFrame:
    """Counts of moves between consecutive versions' statuses (NULL is its own value)."""
    w = Window.partitionBy(key).orderBy(F.col(START))
    pairs = history.select(
        key,
        F.col(status).alias("from_status"),
        F.lead(F.col(status)).over(w).alias("to_status"),
        F.lead(F.col(START)).over(w).alias("_next"),
    ).filter(F.col("_next").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(key).alias("orders"),
    )


def durations_after(
    history: DataFrame, first: str, later: Sequence[str], key: str = "order_id", status: str = "order_status"
) -> DataFrame:
    """Per key, when its status first was ``first``, and when it first was each of ``later`` after that.

    Columns ``<status>_at`` and ``seconds_to_<status>``, named in lower case; NULL where a key
    never came so far. Statuses match in any case of A to Z and without spaces around them.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    state = F.translate(strip_spaces(status), letters, letters.upper())
    began = F.min(F.when(F.col("_state") == first, F.col(START))).over(Window.partitionBy(key))
    dated = history.select(key, START, state.alias("_state")).withColumn("_began", began)
    name = {s: f"{s.lower()}_at" for s in (first, *later)}
    found = dated.groupBy(key).agg(
        F.first("_began").alias(name[first]),
        *[F.min(F.when((F.col("_state") == s) & (F.col(START) > F.col("_began")), F.col(START))).alias(name[s]) for s in later],
    )
    return found.select("*", *[seconds_between(name[s], name[first]).alias(f"seconds_to_{s.lower()}") for s in later])


def repeated_versions(history: DataFrame, key: str = "order_id", status: str = "order_status") -> DataFrame:
    """Keys with more than one version, with the open version's status: the rows a model
    that reads every version (instead of the open one) would repeat."""
    return (
        history.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.when(F.col(END).isNull(), F.struct(F.col(status).alias("s")))).alias("_open"),
        )
        .filter(F.col("versions") > 1)
        .select(key, "versions", F.col("_open.s").alias("current_order_status"))
    )


def late_changes(changes: DataFrame, key: str = "order_id", sequence: str = "updated_at",
                 arrival: str = "_ingestion_ts") -> DataFrame:
    """Changes that arrived after a newer change of the same key had been ingested.

    ``newest_seen`` is the greatest sequence among the key's rows that arrived strictly
    earlier; a row is late when that is strictly greater than its own sequence. One window
    per key with a range frame on arrival micros ending just before the row's arrival.
    """
    arrival_us = F.unix_micros(F.col(arrival))
    w = (
        Window.partitionBy(key)
        .orderBy(arrival_us)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = changes.filter(F.col(key).isNotNull()).select(
        key, sequence, arrival, F.max(F.col(sequence)).over(w).alias("newest_seen")
    )
    return seen.filter(F.col("newest_seen") > F.col(sequence)).select(
        key,
        sequence,
        arrival,
        "newest_seen",
        seconds_between("newest_seen", sequence).alias("lag_seconds"),
    )


def repeated_keys(changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Keys delivered more than once, with the number of distinct value combinations.

    NULL equals NULL when counting combinations (they are compared as one struct).
    """
    nonnull = changes
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    return (
        nonnull.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct(*value_columns)).alias("variants"),
        )
        .filter(F.col("occurrences") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def exact_copies(rows: DataFrame, report_columns: Sequence[str]) -> DataFrame:
    """Distinct full rows that occur more than once (NULL equals NULL), with ``copies``."""
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(*report_columns, "copies")
    )
