"""Shards of near equal size, by sampled splitters.

Texts are ordered by a hash. A sample of them, drawn in proportion to their size, gives the
quantiles that cut the order into many ranges of about equal size. Ranges that turn out
overfull, such as the range of a text with very many copies, are divided further by row.
Then ranges are dealt to shards, the largest first and each to the emptiest shard. Equal
texts so share a shard, unless they would overfill it.

Null texts count as empty. Every row, repeated ones too, gets a place of its own; an empty
table gives an empty result. Only the sample and one row for each range reach the Spark
driver; the number of both is set by ``ranges``.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import saved

SAMPLES_PER_RANGE = 32


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[float]:
    """Quantiles of the order, by size."""
    chance = F.col("_size") * (ranges * SAMPLES_PER_RANGE / total)
    draw = F.pmod(F.xxhash64("_order", "_row", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    keys = np.sort([r[0] for r in rows.filter(draw < chance).select("_order").collect()])
    at = np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else [0.0]
    return [-math.inf, *map(float, at), math.inf]


def _deal(parts: list, shards: int, total: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, slots before it) for all parts of all ranges."""
    whole: dict = {}
    for part in parts:
        whole.setdefault(part["_range"], []).append(part)
    order = lambda unit: (-sum(p["size"] for p in unit), unit[0]["_range"], unit[0]["_part"])
    heap, slots, dealt, divided = [(0, s) for s in range(shards)], [0] * shards, [], []

    def deal(unit: list) -> None:
        size, shard = heapq.heappop(heap)
        for part in sorted(unit, key=lambda p: p["_part"]):
            dealt.append((part["_range"], part["_part"], shard, slots[shard]))
            size, slots[shard] = size + part["size"], slots[shard] + part["rows"]
        heapq.heappush(heap, (size, shard))

    for unit in sorted(whole.values(), key=order):
        # A range that would overfill even the emptiest shard is dealt part by part, after all others.
        if len(unit) > 1 and heap[0][0] + sum(p["size"] for p in unit) > total / shards:
            divided += [[p] for p in unit]
        else:
            deal(unit)
    for unit in sorted(divided, key=order):
        deal(unit)
    return dealt


def assign_shards(docs: DataFrame, shards: int, text: str = "text", ranges: int = 2048) -> DataFrame:
    """``docs`` without its text, with ``size`` (UTF-8 bytes and one more), ``text_crc32``, ``shard`` and ``slot``.

    The slots of a shard are numbered from 0 without gaps.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot")
    spark, source = docs.sparkSession, F.coalesce(F.col(f"`{text}`"), F.lit(""))
    others = [c for c in docs.columns if c != text]
    rows = saved(
        docs.select(
            *[F.col(f"`{c}`") for c in others],
            (F.octet_length(source) + 1).cast("long").alias("_size"), F.crc32(source).alias("_crc"),
            F.shiftrightunsigned(F.xxhash64(source), 11).cast("double").alias("_order"),
            F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in others], F.monotonically_increasing_id()).alias("_row"),
        ),
        "shard_rows",
    )
    total = rows.agg(F.sum("_size")).first()[0] or 1
    bucket = Bucketizer(splits=_splitters(rows, ranges, total), inputCol="_order", outputCol="_range")
    ranged = bucket.transform(rows).withColumn("_range", F.col("_range").cast("int"))
    over = 2 * total / ranges
    sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("size")).filter(F.col("size") > over).collect()
    cuts = spark.createDataFrame([(r[0], math.ceil(r[1] / over)) for r in sizes], "_range int, _parts int")
    divided = ranged.join(F.broadcast(cuts), "_range", "left").withColumn("_part", F.coalesce(F.pmod("_row", "_parts"), F.lit(0)).cast("int"))
    parts = divided.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()
    places = spark.createDataFrame(_deal(parts, shards, total), "_range int, _part int, shard int, _before bigint")
    number = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_order", "_row")) - 1
    return divided.withColumn("_number", number).join(F.broadcast(places), ["_range", "_part"]).select(
        *[F.col(f"`{c}`") for c in others], F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), "shard", (F.col("_before") + F.col("_number")).alias("slot")
    )
