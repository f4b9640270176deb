"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

1. Texts with the same set of shingles are one node from here on.
2. Nodes meet in tiles. A tile holds sets of similar size that share the smallest shingle
   under one of ``SLOTS`` hash orders. Two sets with similarity s share it under one order
   with probability s, so a pair at 0.75 has no tile in common with a chance of
   0.25 ** 24, less than that of an equal 64-bit hash. A passage that very many texts
   have is spread over its many shingles and does not make a large tile.
3. In a tile, each set has a bitmap of its hashed shingles' parities, as wide as its size
   asks. The bits in which two maps differ are at most the shingles that only one of the
   sets has, which bounds the overlap from above. Sets are linked through a growing group,
   so what a thousand copies cost is not all their pairs.
4. What these bounds leave connected is compared exactly, by sorted arrays of shingles.

Tiles with very many nodes are cut into chunks that meet in pairs, so no task has to hold
one whole. Words are runs without white space, A-Z lower-cased. A text with fewer than five
words has its whole sequence as its only shingle; null and empty texts have none and are
linked with nothing. Repeated rows are copies like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.components import connected_components
from tierline.llm.tables import broadcast_if_small, limit_batches, saved
from tierline.llm.words import hashed_words, mix, text_blocks

WIDTH, SLOTS = 5, 24
#: Nodes of a tile, and shingles of an exact comparison, that one task takes at once.
TILE_NODES, TILE_SHINGLES = 20_000, 2_000_000

_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingles, sorted within each text, and each text's first one."""
    words, first = hashed_words(data, offsets)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - np.repeat(first[:-1], count)
    total = np.zeros(len(words), np.uint64)
    for k in range(WIDTH):
        inside = np.flatnonzero(place + k < count[text])
        total[inside] += words[inside + k] * _ODD[k]
    starts = (place <= count[text] - WIDTH) | (place == 0)
    shingles, text = mix(total[starts]), text[starts]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def band_of(sizes: np.ndarray) -> np.ndarray:
    """Bands double in size: band b holds sizes over 2 ** (b - 1), up to 2 ** b; 6 is the first."""
    return np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))), 6).astype(np.int64)


def parity_maps(shingles: np.ndarray, first: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set's bitmap of ``bits`` bits, all in one buffer, and where they start in it."""
    base = np.concatenate([[0], np.cumsum(bits)])
    count = np.diff(first)
    at = (shingles >> np.uint64(8)).astype(np.int64) & np.repeat(bits - 1, count)
    odd = np.bincount(np.repeat(base[:-1], count) + at, minlength=base[-1]) & 1
    return np.packbits(odd.astype(bool), bitorder="little"), base // 8


SKETCH = "_set bigint, n_shingles bigint, _band int, _map binary, _lowest array<bigint>"


def _sketch(columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(len(columns)), 2 << 20):
                shingles, first = shingle_sets(data, offsets)
                count = np.diff(first)
                some = np.flatnonzero(count)
                at = first[:-1][some]
                whole, lowest = np.zeros(end - row, np.uint64), np.zeros((end - row, SLOTS), np.uint64)
                if len(some):
                    whole[some] = np.add.reduceat(mix(shingles + np.uint64(99)), at)
                    for slot in range(SLOTS):
                        least = np.minimum.reduceat((shingles ^ _ODD[slot + 30]) * _ODD[slot], at)
                        lowest[some, slot] = mix(least + np.uint64(slot))
                band = band_of(count)
                maps, places = parity_maps(shingles, first, 2 << band)
                found = [
                    pa.array(whole.view(np.int64)), pa.array(count), pa.array(band.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(maps)]),
                    pa.ListArray.from_arrays(pa.array(np.arange(end - row + 1, dtype=np.int32) * SLOTS), pa.array(lowest.view(np.int64).ravel())),
                ]
                yield pa.RecordBatch.from_arrays([*(c.slice(row, end - row) for c in batch.columns[:-1]), *found], [*columns, "_set", "n_shingles", "_band", "_map", "_lowest"])

    return run


def group_members(sizes: np.ndarray, maps: np.ndarray, sets: list[np.ndarray] | None) -> Iterator[tuple[int, int]]:
    """Links that connect whatever may be similar (or is, with the ``sets`` themselves).

    Each member looks for links only among those that no group has yet.
    """
    free = np.arange(len(sizes))
    while len(free) > 1:
        group, free = [free[0]], free[1:]
        while group and len(free):
            one = group.pop()
            both = sizes[free] + sizes[one]
            near = 4 * np.minimum(sizes[free], sizes[one]) >= 3 * np.maximum(sizes[free], sizes[one])
            near[near] = 7 * np.bitwise_count(maps[free[near]] ^ maps[one]).sum(axis=1, dtype=np.int64) <= both[near]
            if sets is not None and near.any():
                others = [sets[k] for k in free[near]]
                values = np.concatenate(others)
                own = sets[one]
                hit = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                common = np.add.reduceat(hit.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))
                near[near] = 4 * common >= 3 * (both[near] - common)
            for other in free[near]:
                yield one, other
            group += free[near].tolist()
            free = free[~near]


def _folded(maps: list[bytes], words: int) -> np.ndarray:
    """Bitmaps made as narrow as ``words`` 64-bit words; halves that fall together keep their parity."""
    found = np.empty((len(maps), words), np.uint64)
    for k, one in enumerate(maps):
        found[k] = np.bitwise_xor.reduce(np.frombuffer(one, np.uint64).reshape(-1, words), axis=0)
    return found


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and the edges of their runs in it."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.concatenate([[0], np.flatnonzero(new), [len(order)]])


def _edges(a: list, b: list) -> pa.Table:
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _link_tiles(table: pa.Table) -> pa.Table:
    """Possible links in many tiles: rows of ``_tile``, ``_band``, ``_set``, ``n_shingles`` and ``_map``."""
    tile, band, node, size = (table[c].to_numpy() for c in ("_tile", "_band", "_set", "n_shingles"))
    maps = table["_map"].to_pylist()
    order, edges = _runs(tile, band)
    a, b = [], []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high - low > 1:
            rows = order[low:high]
            for x, y in group_members(size[rows], _folded([maps[k] for k in rows], 1 << (band[rows[0]] - 6)), None):
                a.append(node[rows[x]])
                b.append(node[rows[y]])
    return _edges(a, b)


def _link_texts(table: pa.Table) -> pa.Table:
    """Exact links in many groups: rows of ``_tile``, ``_set`` and ``_text``."""
    tile, node = table["_tile"].to_numpy(), table["_set"].to_numpy()
    sets: list[np.ndarray] = []
    for _, _, data, offsets in text_blocks(table["_text"].combine_chunks()):
        shingles, first = shingle_sets(data, offsets)
        sets += np.split(shingles, first[1:-1])
    size = np.array([len(s) for s in sets])
    order, edges = _runs(tile)
    a, b = [], []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        rows = order[low:high]
        rows = rows[np.unique(node[rows], return_index=True)[1]]
        if len(rows) > 1:
            own = [sets[k] for k in rows]
            bits = 1 << int(band_of(size[rows].max()))
            maps, _ = parity_maps(np.concatenate(own), np.concatenate([[0], np.cumsum(size[rows])]), np.full(len(rows), bits))
            for x, y in group_members(size[rows], maps.view(np.uint64).reshape(len(rows), -1), own):
                a.append(node[rows[x]])
                b.append(node[rows[y]])
    return _edges(a, b)


def _chunked(tile: Column, chunks: Column) -> Column:
    """The tile of each pair of chunks that a row takes part in; ``_set`` tells its own chunk."""
    own = F.pmod(F.xxhash64("_set"), chunks)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda k: F.when(chunks == 1, tile).otherwise(F.xxhash64(tile, F.least(own, k), F.greatest(own, k)))))


def row_hash(id_column: str, text: str) -> Column:
    """A hash of a row's id and text. NULLs leave a hash as it is, so it tells where they stand too."""
    both = [F.col(f"`{id_column}`").cast("string"), F.col(f"`{text}`")]
    return F.xxhash64(*both, *[c.isNull() for c in both])


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``id_column``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    ``_row`` is a hash of id and text. ``_group`` tells groups apart even where ids are null or repeated.
    """
    limit_batches(docs.sparkSession)
    row = row_hash(id_column, text).alias("_row")
    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(f"`{id_column}`").alias("_id"), row, F.col(f"`{text}`").alias("_text"))
    sketches = saved(source.mapInArrow(_sketch(["_id", "_row"]), f"_id {kind}, _row bigint, {SKETCH}"), "sketches")
    nodes = saved(sketches.filter("n_shingles > 0").dropDuplicates(["_set"]), "nodes")
    count, total = nodes.agg(F.count("*"), F.sum("n_shingles")).first()

    # A set near the top of its band may also match one of the next band.
    bands = F.when(4 * F.col("n_shingles") > 3 * F.pow(F.lit(2), "_band"), F.array("_band", F.col("_band") + 1)).otherwise(F.array("_band"))
    keys = nodes.select("_set", F.explode("_lowest").alias("_key"), bands.alias("_bands")).select("_set", "_key", F.explode("_bands").alias("_band"))
    shared = keys.groupBy("_key", "_band").agg(F.count("*").alias("_nodes")).filter("_nodes > 1")
    chunks = F.ceil(F.col("_nodes") / TILE_NODES)
    met = keys.join(shared, ["_key", "_band"]).select("_set", "_band", _chunked(F.col("_key"), chunks).alias("_tile"))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(count * SLOTS / 100_000))
    tiles = met.join(nodes.select("_set", "n_shingles", "_map"), "_set").withColumn("_task", F.pmod(F.xxhash64("_tile", "_band"), F.lit(tasks)))
    possible = tiles.groupBy("_task").applyInArrow(_link_tiles, "a bigint, b bigint")
    maybe = connected_components(possible)

    members = nodes.select("_set", "_row", "n_shingles").join(maybe, F.col("_set") == F.col("node"))
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("_chunks"))
    wanted = saved(members.join(sizes, "component").select("_row", "_set", "component", "_chunks"), "members")
    texts = source.join(broadcast_if_small(wanted), "_row").select("_set", "_text", _chunked(F.col("component"), F.col("_chunks")).alias("_tile"))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil((total or 0) / TILE_SHINGLES))
    exact = texts.withColumn("_task", F.pmod(F.xxhash64("_tile"), F.lit(tasks))).groupBy("_task").applyInArrow(_link_texts, "a bigint, b bigint")
    groups = connected_components(exact)

    first = sketches.filter("n_shingles > 0").groupBy("_set").agg(F.min("_id").alias("_first"))
    named = first.join(groups, F.col("_set") == F.col("node"), "left").select("_set", "_first", F.coalesce("component", "_set").alias("_group"))
    names = named.groupBy("_group").agg(F.min("_first").alias("_component"))
    of_set = named.join(names, "_group").select("_set", "_component", "_group")
    return sketches.select("_id", "_row", "_set", "n_shingles").join(of_set, "_set", "left").select(
        F.col("_id").alias(id_column), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("_id")).alias("component_id"), "_row", "_group"
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group: one with the smallest id. Rows without text all stay."""
    groups = saved(similar_groups(docs, id_column, text), "groups")
    lone = groups.filter("n_shingles = 0").select("_row").distinct()
    best = groups.filter("n_shingles > 0").groupBy("_group").agg(F.min(F.struct(F.col(f"`{id_column}`").isNull(), F.col(f"`{id_column}`"), "_row"))["_row"].alias("_row"))
    repeated = groups.groupBy("_row").agg((F.count("*") > 1).alias("_repeated"))
    kept = best.join(repeated, "_row").select("_row", "_repeated").union(lone.select("_row", F.lit(False)))
    row = row_hash(id_column, text)
    found = docs.withColumn("_row", row).join(broadcast_if_small(saved(kept, "kept")), "_row")
    # Only rows that occur more than once, id and text alike, have to meet to leave one.
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    one = found.filter("_repeated").withColumn("_copy", copy).filter("_copy = 1").drop("_copy")
    return found.filter("NOT _repeated").union(one).select(*[F.col(f"`{c}`") for c in docs.columns])
