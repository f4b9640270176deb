"""Lookup tables that may outgrow any worker's memory: sorted 64-bit keys in files.

A table is cut into shards by key. Each shard is a file of sorted keys and one of their
values, which tasks memory-map: a lookup is a binary search, and the operating system keeps
one copy of the pages that all workers of a machine use. Tasks write the files themselves,
so the shared folder has to be one that every machine has mounted. A file appears under its
final name only when complete, and has the same content on every attempt.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import saved
from tierline.session import new_run_folder

SHARD_ROWS = 4_000_000


def local_path(folder: str) -> str:
    """``folder`` as a path that Python can open."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    if "://" in folder:
        raise ValueError(f"lookup tables need a folder that every machine has mounted, not {folder}")
    return folder


@dataclass(frozen=True)
class HashTable:
    """Where a table lies. It has a file pair for every shard; one that is missing is an error."""

    folder: str
    shards: int
    columns: int

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the table has each key, and the keys' values (0 for keys that it hasn't)."""
        found, values = np.zeros(len(keys), bool), np.zeros((len(keys), self.columns), np.int64)
        shard = np.mod(keys.view(np.int64), self.shards)
        order = np.argsort(shard, kind="stable") if self.shards > 1 else np.arange(len(keys))
        edges = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for number in np.flatnonzero(np.diff(edges)):
            own, data = _mapped(self.folder, int(number), self.columns)
            if len(own):
                rows = order[edges[number] : edges[number + 1]]
                at = np.minimum(np.searchsorted(own, keys[rows]), len(own) - 1)
                hit = own[at] == keys[rows]
                found[rows] = hit
                if self.columns:
                    values[rows[hit]] = data[at[hit]]
        return found, values


@lru_cache(maxsize=1024)
def _mapped(folder: str, shard: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    path = os.path.join(folder, f"{shard:06d}")
    if not os.path.getsize(f"{path}.keys"):
        return np.empty(0, np.uint64), np.empty((0, columns), np.int64)
    values = np.memmap(f"{path}.values", np.int64, "r").reshape(-1, columns) if columns else np.empty((0, 0), np.int64)
    return np.memmap(f"{path}.keys", np.uint64, "r"), values


def write_table(rows: DataFrame, name: str) -> HashTable:
    """Write ``rows`` (a column ``key`` without repeats, and value columns, all bigint) as a lookup table."""
    spark = rows.sparkSession
    rows = saved(rows, name)
    values = [c for c in rows.columns if c != "key"]
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    folder = local_path(new_run_folder(spark, name))
    os.makedirs(folder)

    def write(key: tuple, table: pa.Table) -> pa.Table:
        own = table.filter(table["key"].is_valid())
        keys = own["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        arrays = {"keys": keys[order]}
        if values:
            arrays["values"] = np.stack([own[c].to_numpy() for c in values], axis=1)[order]
        for suffix, array in arrays.items():
            path = os.path.join(folder, f"{key[0].as_py():06d}.{suffix}")
            unfinished = f"{path}.{uuid.uuid4().hex}"
            with open(unfinished, "wb") as file:
                file.write(np.ascontiguousarray(array).tobytes())
            os.replace(unfinished, path)
        return pa.table({"written": [len(keys)]})

    # One row without a key for each shard, so that shards without keys are written too.
    every = spark.range(shards).select(F.col("id").alias("_shard"), *[F.lit(None).cast("long").alias(c) for c in ["key", *values]])
    dealt = rows.select(F.pmod("key", F.lit(shards)).cast("long").alias("_shard"), "key", *values).union(every)
    dealt.groupBy("_shard").applyInArrow(write, "written bigint").agg(F.sum("written")).first()
    return HashTable(folder, shards, len(values))
