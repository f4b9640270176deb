"""Exact nearest vectors by inner product, with a vector-approximation file.

Queries and candidates meet in a grid: each cell holds some thousands of vectors of either
side, so a task's memory doesn't grow with the table. In a cell, every vector's components
are quantised to 256 steps. A scan of these approximations gives each candidate an upper
bound of its score; then exact vectors are read by falling bound until no unread one can
reach the k-th best. The cells' results are ranked together.

Vectors with a null or non-finite component, null vectors and rows without an id take no
part. Of rows with the same id only the smallest vector counts. Vectors are compared with
those of the same length. A query never finds its own id; ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_CANDIDATES, CELL_QUERIES = 16_384, 4_096


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of ``vectors``: query numbers, ids and scores. ``own`` are the queries' ids."""
    low = vectors.min(axis=0)
    step = np.maximum((vectors.max(axis=0) - low) / 255, 1e-300)
    cells = np.rint((vectors - low) / step).astype(np.uint8)
    middle = (cells * step + low).astype(np.float32)
    # Half a step in every component, and the rounding of 32-bit sums.
    size = np.abs(queries)
    slack = size @ (step / 2) + (size @ np.abs(vectors).max(axis=0)) * 1e-5 + 1e-9
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    most = min(k + 1, len(vectors))
    for first in range(0, len(queries), 256):
        block = slice(first, first + 256)
        near = queries[block].astype(np.float32) @ middle.T
        least = np.partition(near, len(vectors) - most, axis=1)[:, len(vectors) - most] - 2 * slack[block]
        for q, row in enumerate(near, first):
            wanted = np.flatnonzero(row >= least[q - first])
            wanted = wanted[np.argsort(-row[wanted], kind="stable")]
            wanted = wanted[ids[wanted] != own[q]]
            scores = np.empty(0)
            for at in range(0, len(wanted), 2 * k):
                if at >= k and row[wanted[at]] + slack[q] < np.partition(scores, at - k)[at - k]:
                    break
                scores = np.append(scores, vectors[wanted[at : at + 2 * k]] @ queries[q])
            wanted = wanted[: len(scores)]
            best = np.lexsort((ids[wanted], -scores))[:k]
            found.append((np.full(len(best), q), ids[wanted[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a table, by the vectors' length."""
    ids, column = table["_id"].to_numpy(), table["_vector"].combine_chunks()
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    of_value = np.repeat(lengths, lengths)
    return {int(n): (ids[lengths == n], values[of_value == n].reshape(-1, n)) for n in np.unique(lengths) if n}


def nearest(vectors: DataFrame, is_query: str, k: int, id_column: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the k best vectors for each row where ``is_query`` holds."""
    usable = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(f"`{id_column}`").cast("long").alias("_id"), F.col(f"`{vector}`").cast("array<double>").alias("_vector"), F.expr(is_query).alias("_query"))
        .filter(F.col("_id").isNotNull() & F.col("_vector").isNotNull() & usable)
        .groupBy("_id").agg(F.min("_vector").alias("_vector"), F.bool_or("_query").alias("_query"))
    )
    counts = rows.agg(F.count("*"), F.count_if("_query")).first()
    across = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(counts[0] / CELL_CANDIDATES))
    down = max(1, math.ceil(counts[1] / CELL_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    candidates = rows.select("_id", "_vector", cell(across).alias("x"), every(down).alias("y"))
    queries = rows.filter("_query").select("_id", "_vector", cell(down).alias("y"), every(across).alias("x"))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        columns = [[], [], []]
        if len(asked) and len(there):
            known = _matrix(there)
            for length, (own, wanted) in _matrix(asked).items():
                if length in known:
                    q, ids, scores = search_block(wanted, known[length][1], own, known[length][0], k)
                    for column, part in zip(columns, (own[q], ids, scores), strict=True):
                        column.append(part)
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, types, strict=True)], ["query_id", "id", "score"])

    found = queries.groupBy("x", "y").cogroup(candidates.groupBy("x", "y")).applyInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
