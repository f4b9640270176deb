"""Phrases whose words keep company: frequent, and more often together than chance would have it.

Counting every phrase of a corpus would take far more room than its text, as most occur
once. So phrases are counted twice:

1. Misra-Gries summaries find which phrases may be frequent. Tasks send the phrases of their
   texts to hash partitions, each of which keeps a bounded number of counters. When they run
   out, all are lowered alike and those that reach zero go. What a partition has lowered them
   by in total stays below the wanted count, for it has more counters than its mass divided by
   that count: no frequent phrase is lost. Longer phrases are only looked for where all their
   words, and then all their pairs of words, have passed.
2. The phrases that are left are counted exactly, by their text.

The tables of possible phrases grow with the corpus and are looked up in files.

A text's pieces end at ``.,;:!?`` and at line ends, and a phrase lies within one piece. Words
are parted by spaces and tabs, A-Z lower-cased. Null and empty texts have none, and repeated
rows count each time. Rows without a language are ``und``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.hash_tables import HashTable, write_table
from tierline.llm.tables import limit_batches, saved
from tierline.llm.words import hash_spans, mix, text_blocks, word_spans

#: Bytes of text for each hash partition, phrases that a task gathers before it passes them on,
#: and counters that every partition may have.
PARTITION_BYTES, FLUSH_PHRASES, LEAST_COUNTERS = 1 << 30, 4_000_000, 2_000_000

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True

#: How a phrase's bytes are written: A-Z as a-z, a tab as a space.
_WRITTEN = np.arange(256, dtype=np.uint8)
_WRITTEN[65:91] += 32
_WRITTEN[9] = 32


@lru_cache(maxsize=10_000)
def _seed(group: str) -> int:
    return int.from_bytes(hashlib.blake2b(group.encode(), digest_size=8).digest(), "little")


class Words:
    """The words of a block of texts. A word's hash depends on its text's language too."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: pa.Array):
        self.data, self.groups = data, groups
        self._passed: dict[int, np.ndarray] = {}
        self.starts, self.ends, first = word_spans(data, offsets, SEPARATORS)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        seeds = np.array([_seed(g) for g in groups.dictionary.to_pylist()], np.uint64)[groups.indices.to_numpy()]
        self.hashes = mix(hash_spans(data, self.starts, self.ends) + seeds[self.text])
        breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
        piece = breaks[self.starts] + self.text
        last = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)) if len(piece) else piece
        #: How many words there are from each word to the end of its piece.
        self.room = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(piece)) + 1

    def phrases(self, length: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that begin at the words ``at``."""
        key = self.hashes[at]
        for k in range(1, length):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + k])
        return key

    def possible(self, tables: dict[int, HashTable], length: int) -> np.ndarray:
        """Where phrases of ``length`` words begin whose words, and pairs of words, may all be frequent."""
        starts = np.flatnonzero(self.room >= length)
        for part in range(1, min(length, 3)):
            passed = self.passed(tables, part)
            for k in range(length - part + 1):
                starts = starts[passed[starts + k]]
        return starts

    def passed(self, tables: dict[int, HashTable], length: int) -> np.ndarray:
        """For each word, whether a phrase of ``length`` words that may be frequent begins there."""
        if length not in self._passed:
            starts = self.possible(tables, length)
            passed = self._passed[length] = np.zeros(len(self.room), bool)
            passed[starts[tables[min(length, 3)].find(self.phrases(length, starts))[0]]] = True
        return self._passed[length]

    def written(self, length: int, at: np.ndarray) -> pa.Array:
        """The text of phrases: their words with single spaces between them."""
        words = (at[:, None] + np.arange(length)).ravel()
        begins = self.starts[words] - (np.arange(len(words)) % length > 0)
        sizes = self.ends[words] - begins
        total = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])]
        # More than one space may stand between two words; the one before a word is taken.
        return pa.Array.from_buffers(pa.utf8(), len(at), [None, pa.py_buffer(total[::length].astype(np.int32)), pa.py_buffer(_WRITTEN[data])])


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts (1 each, if not given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[at], np.diff(np.append(at, len(keys))) if counts is None else np.add.reduceat(counts, at) if len(at) else counts


def partition_of(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partitions are ranges of keys."""
    return ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)


class Summary:
    """A Misra-Gries summary that never loses a key which occurs ``wanted`` times."""

    def __init__(self, wanted: int, least: int):
        self.wanted, self.capacity = wanted, least
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.mass = self.lowered = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.mass += int(counts.sum())
        self.capacity = max(self.capacity, 2 * self.mass // self.wanted)
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lowered + cut < self.wanted:
                self.lowered += cut
                left = self.counts > cut
                self.keys, self.counts = self.keys[left], self.counts[left] - cut
            else:  # too much would be lost: more counters instead
                self.capacity *= 2

    def frequent(self) -> np.ndarray:
        """All keys that may occur ``wanted`` times."""
        return self.keys[self.counts + self.lowered >= self.wanted]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        groups = batch.column(0).fill_null("und")
        for row, end, data, offsets in text_blocks(batch.column(1)):
            yield Words(data, offsets, groups.slice(row, end - row).dictionary_encode())


def _gather(lengths: range, tables: dict[int, HashTable], partitions: int) -> Callable:
    """How often a task's texts have each possible phrase, as one row for each hash partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            keys, counts = _summed(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
            edges = np.searchsorted(partition_of(keys, partitions), np.arange(partitions + 1))
            some = np.flatnonzero(np.diff(edges))
            parts = [[a[edges[k] : edges[k + 1]].tobytes() for k in some] for a in (keys, counts.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(p, pa.binary()) for p in parts)], ["part", "keys", "counts"])

        for words in _blocks(batches):
            for length in lengths:
                held.append(_summed(words.phrases(length, words.possible(tables, length))))
            if sum(len(h[0]) for h in held) >= FLUSH_PHRASES:
                yield flush()
                held = []
        if held:
            yield flush()

    return run


def _merge(wanted: int, least: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(wanted, least)
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts"), strict=True):
                summary.add(np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent().view(np.int64))], ["key"])

    run.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return run


def _added(tables: list[pa.Table]) -> pa.Table:
    """Counts of the same phrase as one row."""
    own = ["part", "lang", "phrase", "n_words"]
    return pa.concat_tables(tables).group_by(own, use_threads=False).aggregate([("count", "sum")]).rename_columns([*own, "count"])


def _count(lengths: range, tables: dict[int, HashTable], partitions: int) -> Callable:
    """How often a task's texts have each phrase in ``tables``, as one row for each hash partition.

    An entry without a phrase has the number of a language's words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "lang", "phrase", "n_words", "count"]
        held: list[pa.Table] = []

        def flush(found: pa.Table) -> pa.RecordBatch:
            found = found.sort_by("part").combine_chunks()
            parts, begins = np.unique(found["part"].to_numpy(), return_index=True)
            entries = pa.StructArray.from_arrays([found[c].combine_chunks() for c in names[1:]], names[1:])
            return pa.RecordBatch.from_arrays([pa.array(parts), pa.ListArray.from_arrays(np.append(begins, len(entries)).astype(np.int32), entries)], ["part", "entries"])

        for words in _blocks(batches):
            langs = words.groups.dictionary
            total = np.bincount(words.groups.indices.to_numpy()[words.text], minlength=len(langs))
            none = np.zeros(len(langs), np.int64)
            held.append(pa.table([none, langs, pa.nulls(len(langs), pa.utf8()), none, total], names))
            for length in lengths:
                at = np.flatnonzero(words.passed(tables, length))
                keys, first, counts = np.unique(words.phrases(length, at), return_index=True, return_counts=True)
                at = at[first]
                own = [partition_of(keys, partitions), words.groups.take(pa.array(words.text[at])).cast(pa.utf8()), words.written(length, at), np.full(len(at), length), counts]
                held.append(pa.table(own, names))
            if sum(map(len, held)) >= FLUSH_PHRASES // 8:
                held = [_added(held)]
                # The same phrases come again in later texts, so they stay here while there is room.
                if len(held[0]) >= FLUSH_PHRASES // 16:
                    yield flush(held.pop())
        if held:
            yield flush(_added(held))

    return run


def _add_up(wanted: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        room = FLUSH_PHRASES
        for batch in batches:
            entries = pa.Table.from_struct_array(batch.column("entries").flatten())
            held.append(entries.add_column(0, "part", [np.zeros(len(entries), np.int64)]))
            if sum(map(len, held)) >= room:
                held = [_added(held)]
                room = max(room, 2 * len(held[0]))
        found = _added(held)
        kept = pc.or_(pc.greater_equal(found["count"], wanted), pc.is_null(found["phrase"]))
        yield from found.filter(kept).drop_columns(["part"]).to_batches()

    run.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return run


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, group: str = "lang", text: str = "text", least_counters: int = LEAST_COUNTERS) -> DataFrame:
    """All phrases of 1 to ``max_words`` words that a language has ``min_count`` times or more.

    Columns ``lang``, ``phrase``, ``n_words`` and ``count``. A row without a phrase has the
    number of all the language's words.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(F.col(f"`{group}`").cast("string"), F.col(f"`{text}`"))
    size = source.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(spark.sparkContext.defaultParallelism, math.ceil(size / PARTITION_BYTES))
    tables: dict[int, HashTable] = {}
    for lengths in (range(1, 2), range(2, min(max_words, 2) + 1), range(3, max_words + 1)):
        if lengths:
            parts = source.mapInArrow(_gather(lengths, tables, partitions), "part bigint, keys binary, counts binary")
            possible = parts.groupBy("part").applyInArrow(_merge(min_count, least_counters), "key bigint")
            tables = tables | {lengths[0]: write_table(possible, "possible_phrases")}
    entry = "lang: string, phrase: string, n_words: bigint, count: bigint"
    counted = source.mapInArrow(_count(range(1, max_words + 1), tables, partitions), f"part bigint, entries array<struct<{entry}>>")
    return saved(counted.groupBy("part").applyInArrow(_add_up(min_count), entry.replace(":", "")), "phrases")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, group: str = "lang", text: str = "text", least_counters: int = LEAST_COUNTERS) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts meet than chance would have it.

    Cut after its first words, a phrase that occurs ``a`` times has parts that occur ``l`` and
    ``r`` times. Its ``score`` is ``1000 * a * n / (l * r)``, rounded down, at the cut where
    that is lowest; ``n`` is the number of the language's words. Phrases that always occur
    within one longer frequent phrase are left out.
    """
    counts = frequent_phrases(docs, min_count, max_words, group, text, least_counters)
    phrases = counts.filter("phrase IS NOT NULL").withColumn("n_words", F.col("n_words").cast("int"))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    # A phrase within a longer one that is as frequent also lies within one that has a single word more.
    inner = phrases.filter("n_words > 2").select("lang", F.explode(F.array(part(1, F.col("n_words") - 1), part(2, F.col("n_words") - 1))).alias("phrase"), "count")
    covered = inner.groupBy("lang", "phrase").agg(F.max("count").alias("count"))
    own = phrases.filter("n_words > 1").join(covered, ["lang", "phrase", "count"], "left_anti")
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = own.select("lang", "phrase", "n_words", F.col("count").alias("a"), cut)
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    total = counts.filter("phrase IS NULL").select("lang", F.col("count").alias("n"))
    measured = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(total, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)").alias("score")
    best = measured.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score, "k", "l", "r")).alias("low"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
