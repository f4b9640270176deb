"""A positional inverted index over a corpus, searched for phrases and for words that stand close together.

The index is a table of segments. A segment covers some thousand whole documents and lists,
for each of their words, the places where it stands. Tasks build segments from their own
documents, so nothing is shuffled, and a search reads every segment once for each block of
phrases.

A search looks for windows: ``width`` consecutive words of a phrase, or the whole of a
shorter one. In each segment it starts from the window's rarest word there and keeps those
of its places around which the places of all the other words fit, the next rarest first. A
window with a word that the segment lacks costs nothing.

Words are runs of letters, digits and bytes beyond ASCII, A-Z lower-cased. Null and empty
texts have none. Repeated documents are found each for itself, as are repeated phrases. A
document longer than a segment gets one of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import limit_batches, saved
from tierline.llm.words import hashed_words, text_blocks

#: Words of a segment, of a stored piece of a phrase, and of a block of phrases that tasks get at once.
SEGMENT_WORDS, PIECE_WORDS, BLOCK_WORDS = 2_000_000, 100_000, 4_000_000

#: Places that are compared at once.
_CANDIDATES = 1_000_000

SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

POSTINGS = "_segment bigint, _terms binary, _ends binary, _places binary"
PASSAGE = "item_start: bigint, start: bigint, n_words: bigint, exact: boolean"


def _fields(df: DataFrame, columns: list[str], mark: str = " ") -> list[str]:
    return [f"`{c}`{mark}{df.schema[c].dataType.simpleString()}" for c in columns]


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The index of ``docs[text]``, stored in the shared folder. It keeps the other columns of ``docs``."""
    limit_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c not in (text, "n_words", "passages")]
    members = ", ".join([*_fields(docs, columns, ": "), "n_words: bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[list[pa.Array], np.ndarray, np.ndarray]] = []
        size, segment = 0, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32

        def flush() -> pa.RecordBatch:
            words = np.concatenate([h[1] for h in held])
            places = np.argsort(words, kind="stable")
            terms = words[places]
            last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else places
            rows = [pa.concat_arrays([h[0][k] for h in held]) for k in range(len(columns))]
            own = pa.StructArray.from_arrays([*rows, pa.array(np.concatenate([h[2] for h in held]))], [*columns, "n_words"])
            blobs = [terms[last], (last + 1).astype(np.uint32), places.astype(np.uint32)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(own)], own), pa.array([segment]), *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
                ["_docs", "_segment", "_terms", "_ends", "_places"],
            )

        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(len(columns))):
                words, first = hashed_words(data, offsets, SEPARATORS)
                held.append(([c.slice(row, end - row) for c in batch.columns[:-1]], words, np.diff(first)))
                size += len(words) + end - row
                if size >= SEGMENT_WORDS:
                    yield flush()
                    held, size, segment = [], 0, segment + 1
        if held:
            yield flush()

    source = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`"))
    return saved(source.mapInArrow(run, f"_docs array<struct<{members}>>, {POSTINGS}"), "phrase_index")


def _phrase_pieces(phrases: DataFrame, id_column: str, text: str, width: int) -> DataFrame:
    """Phrases as hashes of their words, in pieces that overlap by all but one word of a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch.column(1)):
                words, first = hashed_words(data, offsets, SEPARATORS)
                cuts = [
                    (row + k, start - low, words[start : min(start + PIECE_WORDS + width - 1, high)])
                    for k, (low, high) in enumerate(zip(first[:-1], first[1:], strict=True))
                    for start in range(low, max(high - width + 1, low + (high > low)), PIECE_WORDS)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([c[0] for c in cuts], pa.int64())), pa.array([c[1] for c in cuts], pa.int64()),
                        pa.array([len(c[2]) for c in cuts], pa.int64()), pa.array([c[2].tobytes() for c in cuts], pa.binary()),
                    ],
                    ["item_id", "start", "size", "words"],
                )

    source = phrases.select(F.col(f"`{id_column}`").alias("item_id"), F.col(f"`{text}`"))
    return source.mapInArrow(run, f"{_fields(source, ['item_id'])[0]}, start bigint, size bigint, words binary")


@dataclass(frozen=True)
class Windows:
    """A block of phrases, cut into windows.

    ``words`` has a row for each window: places in ``terms``, the phrases' distinct words. Rows
    of short phrases are filled up with -1. ``piece`` and ``start`` tell where a window is from.
    """

    terms: np.ndarray
    words: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    items: pa.Array

    @staticmethod
    def of(pieces: pa.Table, width: int) -> Windows:
        found, piece, start = [np.empty((0, width), np.int64)], [], []
        lists = [np.frombuffer(w, np.uint64) for w in pieces["words"].to_pylist()]
        terms, index = np.unique(np.concatenate([*lists, np.empty(0, np.uint64)]), return_inverse=True)
        at = 0
        for k, (words, first) in enumerate(zip(lists, pieces["start"].to_pylist(), strict=True)):
            own = index[at : at + len(words)]
            at += len(words)
            own = np.pad(own, (0, max(width - len(own), 0)), constant_values=-1)
            found.append(np.lib.stride_tricks.sliding_window_view(own, width))
            piece.append(np.full(len(found[-1]), k))
            start.append(first + np.arange(len(found[-1])))
        none = [np.empty(0, np.int64)]
        return Windows(terms, np.concatenate(found), np.concatenate(piece + none), np.concatenate(start + none), pieces["item_id"].combine_chunks())


def find_windows(windows: Windows, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of (window, place, length, exact) for all that a segment holds.

    Exact finds have the window's words in a row. The others have all of them, in any order,
    within ``reach`` words; one is given for each place of the rarest word.
    """
    if not len(terms) or not len(windows.words):
        return
    at = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    low = np.where(at > 0, ends[at - 1], 0).astype(np.int64)
    count = np.where(terms[at] == windows.terms, ends[at] - low, 0)
    filled = windows.words >= 0
    counts = np.where(filled, count[windows.words], np.iinfo(np.int64).max)
    live = np.flatnonzero(counts.min(axis=1) > 0)
    if not len(live):
        return
    # The wanted words' places, word by word, so that a binary search finds any of them.
    used = np.unique(windows.words[live][filled[live]])
    slot = np.zeros(len(windows.terms), np.int64)
    slot[used] = np.arange(len(used))
    first = np.cumsum(count[used]) - count[used]
    rows = np.repeat(low[used] - first, count[used]) + np.arange(count[used].sum())
    keys = (np.repeat(np.arange(len(used)), count[used]) << 32) + places[rows]
    order = np.argsort(counts[live], axis=1, kind="stable")
    lead = windows.words[live, order[:, 0]]
    total = np.cumsum(count[lead])
    edges = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], _CANDIDATES)), len(live)))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        size = count[lead[a:b]]
        window = np.repeat(np.arange(a, b), size)
        place = keys[np.repeat(first[slot[lead[a:b]]] - np.cumsum(size) + size, size) + np.arange(size.sum())] & 0xFFFFFFFF
        start = place - order[window, 0]
        exact, near = start >= 0, np.full(len(window), reach > 0)
        for k in range(1, order.shape[1]):
            word = windows.words[live[window], order[window, k]]
            held = np.flatnonzero((exact | near) & (word >= 0))
            base = slot[word[held]] << 32
            wanted = base + start[held] + order[window[held], k]
            exact[held] &= keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
            if reach:
                after = np.searchsorted(keys, base + np.maximum(place[held] - reach + 1, 0))
                near[held] &= (after < len(keys)) & (keys[np.minimum(after, len(keys) - 1)] - base < place[held] + reach)
        length = filled[live[window]].sum(axis=1)
        yield live[window[exact]], start[exact], length[exact], np.ones(exact.sum(), bool)
        close = np.flatnonzero(near & ~exact)
        if len(close):
            yield _closest(windows.words[live[window[close]]], live[window[close]], place[close], slot, keys, reach)


def _closest(words: np.ndarray, window: np.ndarray, place: np.ndarray, slot: np.ndarray, keys: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """The last span of ``reach`` words at most around each place that holds all of a window's words."""
    start, length = np.full(len(place), -1), np.zeros(len(place), np.int64)
    for back in range(reach):
        begin = place - back
        open_ = np.flatnonzero((start < 0) & (begin >= 0))
        end = np.zeros(len(open_), np.int64)
        for k in range(words.shape[1]):
            word = words[open_, k]
            base = slot[word] << 32
            at = np.searchsorted(keys, base + begin[open_])
            found = keys[np.minimum(at, len(keys) - 1)] - base
            found = np.where((at < len(keys)) & (found < reach + begin[open_]), found, 1 << 40)
            end = np.maximum(end, np.where(word >= 0, found, 0))
        fits = end < begin[open_] + reach
        start[open_[fits]], length[open_[fits]] = begin[open_[fits]], end[fits] + 1 - begin[open_[fits]]
    some = start >= 0
    return window[some], start[some], length[some], np.zeros(some.sum(), bool)


def _joined(windows: Windows, found: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Finds of one document and phrase that continue or overlap each other as one passage.

    Gives (document, piece, place in the phrase, place in the document, length, exact), by document.
    """
    window, start, length, exact = found
    doc = np.searchsorted(first, start, side="right") - 1
    inside = start + length <= first[doc + 1]
    window, start, length, exact, doc = (x[inside] for x in (window, start, length, exact, doc))
    piece, item = windows.piece[window], windows.start[window]
    # Exact finds continue each other along one alignment of phrase and document; others need only overlap.
    line = np.where(exact, start - item, 0)
    order = np.lexsort((start, line, exact, piece, doc))
    doc, piece, item, start, length, exact, line = (x[order] for x in (doc, piece, item, start, length, exact, line))
    new = np.ones(len(doc), bool)
    same = (doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1]) & (exact[1:] == exact[:-1]) & (line[1:] == line[:-1])
    new[1:] = ~same
    group = np.cumsum(new)
    reached = np.maximum.accumulate(start + length + group * (1 << 40)) - group * (1 << 40) if len(doc) else start
    new[1:] |= start[1:] > np.where(exact[1:], start[:-1] + 1, reached[:-1])
    at = np.flatnonzero(new)
    end = np.maximum.reduceat(start + length, at) if len(at) else at
    return doc[at], piece[at], item[at], start[at] - first[doc[at]], end - start[at], exact[at]


def _search(columns: list[str], pieces, width: int, reach: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows.of(pieces.value, width)
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column("_docs").slice(row, 1).flatten()
                kinds = (("_terms", np.uint64), ("_ends", np.uint32), ("_places", np.uint32))
                postings = [np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in kinds]
                first = np.concatenate([[0], np.cumsum(docs.field("n_words").to_numpy())])
                found = [*find_windows(windows, *postings, reach)]
                none = [np.empty(0, np.int64)] * 3 + [np.empty(0, bool)]
                doc, piece, *spans = _joined(windows, [np.concatenate(x) for x in zip(none, *found, strict=True)], first)
                names = ["item_id", "item_start", "start", "n_words", "exact"]
                passages = pa.StructArray.from_arrays([windows.items.take(pa.array(piece)), *map(pa.array, spans)], names)
                lists = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(docs) + 1)).astype(np.int32), passages)
                number = pa.array(np.arange(len(docs)))
                segment = pa.array(np.full(len(docs), batch.column("_segment")[row].as_py()))
                yield pa.RecordBatch.from_arrays([*docs.flatten(), segment, number, lists], [*columns, "_segment", "_number", "passages"])

    return run


def find_phrases(index: DataFrame, phrases: DataFrame, width: int = 10, reach: int = 0, id_column: str = "item_id", text: str = "text") -> DataFrame:
    """Each indexed document with ``n_words`` and the ``passages`` that it shares with ``phrases``.

    A passage tells the phrase, where it begins there and in the document, and how many of
    the document's words it covers. Exact ones have at least ``width`` words in a row in
    common, or all words of a shorter phrase. With ``reach``, passages that aren't exact are
    given too: there the words of a window all stand within ``reach`` words, in any order.

    Phrases go to the tasks in blocks of bounded size. Passages of phrases over
    ``PIECE_WORDS`` words may come in several parts.
    """
    spark = index.sparkSession
    pieces = saved(_phrase_pieces(phrases, id_column, text, width), "phrases")
    total = pieces.agg(F.sum("size")).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_WORDS))
    docs = index.schema["_docs"].dataType.elementType
    item = pieces.schema["item_id"].dataType.simpleString()
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs), "_segment bigint, _number bigint", f"passages array<struct<item_id: {item}, {PASSAGE}>>"]
    found = None
    for block in range(blocks):
        own = pieces.filter(F.pmod(F.xxhash64("item_id", "start", "words"), F.lit(blocks)) == block).toArrow()
        part = index.mapInArrow(_search(docs.names, spark.sparkContext.broadcast(own), width, reach), ", ".join(schema))
        found = part if found is None else found.unionAll(part)
    if blocks > 1:
        others = [F.first(f"`{c}`").alias(c) for c in docs.names]
        found = found.groupBy("_segment", "_number").agg(*others, F.flatten(F.collect_list("passages")).alias("passages"))
    return found.drop("_segment", "_number")
