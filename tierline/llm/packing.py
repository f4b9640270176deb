"""Packing documents into training sequences of one length.

Each task tokenizes its documents and packs them in blocks of some hundred sequences, so
nothing is shuffled and memory doesn't grow with the input. Long documents first fill
sequences of their own. What remains of each is taken by falling length and goes to the
cheapest sequence that has room, where a piece of n tokens costs n plus a quadratic part for
attention; sequences of a block so take about equally long to train on. A piece that fits
nowhere is cut to fill up the sequence with the most room. A block wastes less than one
sequence.

Null and empty texts are a lone end mark. Repeated rows are packed each for itself. A
document's pieces lie in the same block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierline.llm.tables import limit_batches
from tierline.llm.token_ids import encoder
from tierline.llm.words import text_blocks

BLOCK_SEQUENCES = 512

PIECE = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, `offset` bigint, ids binary"


def pack_block(lengths: np.ndarray, capacity: int, quadratic: float) -> np.ndarray:
    """Rows of (document, start, length, sequence, offset), ordered by document and start."""
    full = lengths // capacity
    owner = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([owner, nth * capacity, np.full(len(owner), capacity), np.arange(len(owner)), np.zeros(len(owner), np.int64)], axis=1)
    rest = lengths % capacity
    bins = -(-int(rest.sum()) // capacity)
    room, cost = np.full(bins, capacity), np.zeros(bins)
    pieces = []
    for doc in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]:
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            fits = room >= left
            best = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            size = min(left, int(room[best]))
            pieces.append((doc, start, size, len(owner) + best, capacity - room[best]))
            room[best] -= size
            cost[best] += size + quadratic * size * size
            start, left = start + size, left - size
    packed = np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)])
    return packed[np.lexsort((packed[:, 1], packed[:, 0]))]


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096, quadratic: float = 1 / 4096, text: str = "text") -> DataFrame:
    """One row for each piece of a document: where it stands in the document and in its sequence.

    ``vocabulary`` is the content of a tokenizers JSON file. ``ids`` holds the piece's
    tokens as little-endian unsigned 32-bit numbers. The other columns are those of
    ``docs`` but the text.
    """
    docs = docs.drop("start", "length", "doc_tokens", "sequence_id", "offset", "ids")
    limit_batches(docs.sparkSession)
    others = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text), PIECE])
    names = [*others, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(shared.value)
        held: list[tuple[list[pa.Array], np.ndarray, np.ndarray]] = []
        waiting, sequence = 0, (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32

        def flush(sequence: int) -> tuple[pa.RecordBatch, int]:
            ids = np.concatenate([h[1] for h in held])
            lengths = np.concatenate([h[2] for h in held])
            packed = pack_block(lengths, capacity, quadratic)
            doc, start, length, place, offset = packed.T
            # Pieces are in the order of the ids, without gaps, so they share one buffer.
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            blobs = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            rows = [pa.concat_arrays([h[0][k] for h in held]).take(pa.array(doc)) for k in range(len(others))]
            found = [*rows, *map(pa.array, (start, length, lengths[doc], sequence + place, offset)), blobs]
            return pa.RecordBatch.from_arrays(found, names), sequence + int(place.max()) + 1

        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(len(others)), 1 << 20):
                ids, first = tokens.encode(data, offsets, end_id)
                held.append(([c.slice(row, end - row) for c in batch.columns[:-1]], ids, np.diff(first)))
                waiting += len(ids)
                if waiting >= BLOCK_SEQUENCES * capacity:
                    found, sequence = flush(sequence)
                    yield found
                    held, waiting = [], 0
        if held:
            yield flush(sequence)[0]

    return docs.select(*[f"`{c}`" for c in others], f"`{text}`").mapInArrow(run, fields)
