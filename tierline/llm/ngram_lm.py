"""An interpolated modified Kneser-Ney n-gram model, counted in Spark.

Training makes three kinds of tables, each cut into shards by key range: n-grams with their
counts, contexts with the totals that discounting needs, and words. A shard is a pair of
files, a sorted array of 64-bit keys and an array of values in the same order. Scoring
tasks memory-map the files, so the operating system keeps one copy of the pages that all
workers of a machine use, and a lookup is a binary search.

The tables grow with the corpus and never pass through the Spark driver; it sees one row
of sums for each length. Tasks write the files themselves, so ``folder`` has to be a path that
every machine has mounted (a shared disk). Files appear under their final name only when
complete and have the same content on every attempt: a task that runs twice does no harm.

The model's tokens are a text's words, A-Z lower-cased, and one end mark. A null or empty
text is a lone end mark. Training on no text at all gives a model that knows no word and
scores every token alike.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.hash_tables import local_path
from tierline.llm.words import hashed_words, mix, text_blocks

#: Hashes that stand for the marks before and after a text.
START, END = np.uint64(0x5BD1E995A5A5A5A5), np.uint64(0xC2B2AE3D27D4EB4F)

#: Tokens that a counting task gathers before it passes their n-grams on.
FLUSH_TOKENS = 6_000_000

PART = "kind string, shard int, data binary"

#: What ``_pack`` gives for no records.
NOTHING = bytes(16)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def gram_keys(words: list[np.ndarray]) -> np.ndarray:
    """One key for each n-gram; ``words`` has an array for each position."""
    key = words[0]
    for word in words[1:]:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word)
    return key


def token_grams(words: np.ndarray, first: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The token at each position after its ``order - 1`` predecessors, and each text's first token."""
    texts, pad = len(first) - 1, order - 1
    length = np.diff(first)
    at = np.arange(len(words)) + np.repeat(np.arange(texts) * (pad + 1) + pad, length)
    padded = np.full(len(words) + texts * (pad + 1), START)
    padded[at] = words
    ends = first[1:] + np.arange(1, texts + 1) * (pad + 1) - 1
    padded[ends] = END
    tokens = np.flatnonzero(padded != START)
    return [padded[tokens - back] for back in range(pad, -1, -1)], first + np.arange(texts + 1)


def _sums(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each occurs first, and the sums of their values."""
    if not len(keys):
        return keys, np.empty(0, np.int64), values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], order[new], [np.add.reduceat(v[order], new) for v in values]


def _pack(words: list[np.ndarray], counts: list[np.ndarray]) -> bytes:
    """Records ordered by their first word, which is stored once for all that share it."""
    order = np.argsort(words[0], kind="stable")
    head = words[0][order]
    new = np.flatnonzero(np.concatenate([[True], head[1:] != head[:-1]]))
    runs = np.diff(np.append(new, len(head))).astype(np.uint32)
    parts = [np.array([len(head), len(new)], np.int64), head[new], runs, *(w[order] for w in words[1:]), *(c[order].astype(np.int64) for c in counts)]
    return b"".join(p.tobytes() for p in parts)


def _unpack(data: bytes, words: int, counts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    n, heads = np.frombuffer(data, np.int64, 2)
    at = 16
    head = np.frombuffer(data, np.uint64, heads, at)
    runs = np.frombuffer(data, np.uint32, heads, at := at + 8 * heads)
    at += 4 * heads
    rest = [np.frombuffer(data, np.uint64, n, at + 8 * n * k) for k in range(words - 1)]
    at += 8 * n * (words - 1)
    return [np.repeat(head, runs), *rest], [np.frombuffer(data, np.int64, n, at + 8 * n * k) for k in range(counts)]


def _parts(kind: str, keys: np.ndarray, words: list[np.ndarray], counts: list[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Records with sorted keys as one row for each shard."""
    edges = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        cut = slice(edges[shard], edges[shard + 1])
        packed = _pack([w[cut] for w in words], [c[cut] for c in counts])
        yield pa.RecordBatch.from_arrays([pa.array([kind]), pa.array([shard], pa.int32()), pa.array([packed], pa.binary())], ["kind", "shard", "data"])


def _count(order: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            words = [np.concatenate([h[1][k] for h in held]) for k in range(order)]
            keys, at, (counts,) = _sums(np.concatenate([h[0] for h in held]), [np.concatenate([h[2] for h in held])])
            yield from _parts(f"gram{order}", keys, [w[at] for w in words], [counts], shards)

        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                grams, _ = token_grams(*hashed_words(data, offsets), order)
                keys, at, (counts,) = _sums(gram_keys(grams), [np.ones(len(grams[0]), np.int64)])
                held.append((keys, [g[at] for g in grams], counts))
                tokens += len(keys)
                if tokens >= FLUSH_TOKENS:
                    yield from flush()
                    held, tokens = [], 0
        if held:
            yield from flush()

    return run


def _write(folder: str, name: str, keys: np.ndarray, values: np.ndarray) -> None:
    for suffix, array in (("keys", keys), ("values", values)):
        unfinished = os.path.join(folder, f"{name}.{suffix}.{uuid.uuid4().hex}")
        with open(unfinished, "wb") as file:
            file.write(np.ascontiguousarray(array).tobytes())
        os.replace(unfinished, os.path.join(folder, f"{name}.{suffix}"))


def _merge(order: int, shards: int, folder: str):
    """Add up what tasks have counted for one shard, write it, and pass on what lower orders need."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        size = int(kind[-1])
        passed: list[pa.RecordBatch] = []
        blobs = [x.as_py() for x in table.column("data")]
        if kind.startswith("sums"):
            return table.select(["kind", "shard", "data"])
        fields = 4 if kind.startswith("context") else 1 if size == order else 2
        width = 1 if kind.startswith("context") else size
        read = [_unpack(b, width, fields) for b in blobs]
        words = [np.concatenate([r[0][k] for r in read]) for k in range(width)]
        keys, at, counts = _sums(gram_keys(words), [np.concatenate([r[1][k] for r in read]) for k in range(fields)])
        words = [w[at] for w in words]
        if kind.startswith("context"):
            values = np.stack(counts, axis=1).astype(np.float64)
            stats = [len(keys), 0, 0, 0, 0, 0, 0]
        else:
            raw, types = counts[-1], counts[0]
            if 1 < size < order:
                types = np.where(words[0] == START, raw, types)
            stats = [len(keys), int(raw.sum()), int(types.sum()), *(int((types == k).sum()) for k in (1, 2, 3, 4))]
            values = np.minimum(types, 0xFFFFFFFF).astype(np.uint32) if size > 1 else np.stack([types, raw], axis=1)
            if size > 1:
                context = gram_keys(words[:-1])
                few = [(types == 1).astype(np.int64), (types == 2).astype(np.int64), (types >= 3).astype(np.int64)]
                ctx, _, totals = _sums(context, [types, *few])
                passed += _parts(f"context{size}", ctx, [ctx], totals, shards)
                lower, at, sums = _sums(gram_keys(words[1:]), [np.ones(len(keys), np.int64), raw])
                passed += _parts(f"gram{size - 1}", lower, [w[at] for w in words[1:]], sums, shards)
        _write(folder, f"{kind}-{shard:06d}", keys, values)
        row = np.array(stats, np.int64).tobytes()
        passed.append(pa.RecordBatch.from_arrays([pa.array([f"sums_{kind}"]), pa.array([shard], pa.int32()), pa.array([row], pa.binary())], ["kind", "shard", "data"]))
        return pa.Table.from_batches(passed)

    return run


def _add(table: pa.Table) -> pa.Table:
    """The sums of all shards of one kind, a few numbers each, as one row."""
    total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["data"])
    return pa.table({"kind": table["kind"][:1], "shard": pa.array([0], pa.int32()), "data": pa.array([total.tobytes()], pa.binary())})


@dataclass(frozen=True)
class KneserNey:
    """A trained model: where its tables lie, and what holds for all of them.

    ``types`` is the sum of the words' continuation counts and ``few`` tells how many words
    have one, two, and more of them.
    """

    folder: str
    order: int
    shards: int
    tokens: int
    vocabulary: int
    types: int
    few: tuple[int, int, int]
    discounts: tuple[tuple[float, float, float], ...]

    def find(self, kind: str, keys: np.ndarray, columns: int, dtype) -> np.ndarray:
        """The table's values for ``keys``, and zeros for keys that it hasn't."""
        order = np.argsort(keys)
        wanted = keys[order]
        found = np.zeros((len(keys), columns), dtype)
        edges = np.searchsorted(shard_of(wanted, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            table, values = _mapped(self.folder, f"{kind}-{shard:06d}", columns, dtype)
            if len(table):
                cut = slice(edges[shard], edges[shard + 1])
                at = np.minimum(np.searchsorted(table, wanted[cut]), len(table) - 1)
                hit = table[at] == wanted[cut]
                found[order[cut][hit]] = values[at[hit]]
        return found

    def token_scores(self, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each n-gram's last token, and how often training saw that token."""
        word = self.find("gram1", grams[-1], 2, np.int64)
        spare = np.dot(self.discounts[0], self.few) / self.types if self.types else 1.0
        p = self._kept(word[:, 0], 1) / max(self.types, 1) + spare / (self.vocabulary + 1)
        for size in range(2, self.order + 1):
            before = gram_keys(grams[-size:-1])
            context = self.find(f"context{size}", before, 4, np.float64)
            count = self.find(f"gram{size}", gram_keys(grams[-size:]), 1, np.uint32)[:, 0]
            seen = context[:, 0] > 0
            total = np.where(seen, context[:, 0], 1)
            left = np.where(seen, context[:, 1:] @ np.array(self.discounts[size - 1]) / total, 1)
            p = self._kept(count, size) / total + left * p
        return np.log10(p), word[:, 1]

    def _kept(self, count: np.ndarray, size: int) -> np.ndarray:
        """Counts less their discounts."""
        cut = np.array([0.0, *self.discounts[size - 1]])
        return count - cut[np.minimum(count, 3).astype(np.int64)]


@lru_cache(maxsize=1024)
def _mapped(folder: str, name: str, columns: int, dtype) -> tuple[np.ndarray, np.ndarray]:
    path = os.path.join(folder, name)
    if not os.path.getsize(f"{path}.keys"):  # a missing file is an error: every shard has been written
        return np.empty(0, np.uint64), np.empty((0, columns), dtype)
    return np.memmap(f"{path}.keys", np.uint64, "r"), np.memmap(f"{path}.values", dtype, "r").reshape(-1, columns)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """The three discounts, from how many n-grams occur once, twice, three and four times.

    Where a corpus is too small to have them all, one half to one and a half.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))


def train(docs: DataFrame, folder: str, order: int = 2, text: str = "text", shard_bytes: int = 32 << 20) -> KneserNey:
    """Count ``docs[text]`` and write the model's tables into the new folder ``folder``.

    ``shard_bytes`` of text make a shard. One task holds what tasks have counted for one
    shard, which takes some ten times that memory at most.
    """
    if order < 2:
        raise ValueError("order has to be 2 or more")
    folder = local_path(folder)
    os.makedirs(folder)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / shard_bytes))
    parts = docs.select(text).mapInArrow(_count(order, shards), PART)
    for size in range(order, 0, -1):
        # Shards without n-grams are written too, so that a file that is missing later is noticed.
        kinds = [f"gram{size}", *[f"context{size + 1}"] * (size < order)]
        every = docs.sparkSession.range(shards).select(F.explode(F.array(*map(F.lit, kinds))).alias("kind"), F.col("id").cast("int").alias("shard"), F.lit(NOTHING).alias("data"))
        parts = parts.union(every).groupBy("kind", "shard").applyInArrow(_merge(order, shards, folder), PART)
    sums = {row.kind: np.frombuffer(bytes(row.data), np.int64) for row in parts.groupBy("kind").applyInArrow(_add, PART).collect()}
    levels = [sums.get(f"sums_gram{k}", np.zeros(7, np.int64)) for k in range(1, order + 1)]
    words = levels[0]
    few = (int(words[3]), int(words[4]), int(words[0] - words[3] - words[4]))
    return KneserNey(folder, order, shards, int(words[1]), int(words[0]), int(words[2]), few, tuple(_discounts(*map(int, x[3:])) for x in levels))


SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score(docs: DataFrame, model: KneserNey, text: str = "text") -> DataFrame:
    """``docs`` without its text, with each whole text's log10 probability.

    ``n_tokens`` counts the end mark too and ``n_known`` the tokens that training has seen.
    ``base_score`` is what a model of single tokens with add-one smoothing gives. The
    perplexity of a text is ``10 ** (-score / n_tokens)``.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text), SCORES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(len(others))):
                grams, first = token_grams(*hashed_words(data, offsets), model.order)
                p, seen = model.token_scores(grams)
                n = np.diff(first)
                base = np.add.reduceat(np.log10(seen + 1.0), first[:-1]) - n * math.log10(model.tokens + model.vocabulary + 1)
                columns = [n, np.add.reduceat((seen > 0).astype(np.int64), first[:-1]), np.full(len(n), model.tokens), base, np.add.reduceat(p, first[:-1])]
                rest = batch.slice(row, end - row).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, columns)], [*others, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(*[f"`{c}`" for c in others], f"`{text}`").mapInArrow(run, schema)
