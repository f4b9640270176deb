"""Word splitting and hashing over whole Arrow text columns with numpy.

A word is a run of bytes other than space and the control characters 0x09-0x0D. All words
of a block of texts are found and hashed at once; no Python object is made per word. Null
texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes hashed at a time, so that the tables of powers stay in the processor's cache.
_CHUNK = 1 << 18

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * _CHUNK), base & _MASK, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table[:size]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``block_bytes``.

    Yields the first row, the row after the last, the UTF-8 bytes of those rows' texts and
    the texts' offsets in them (one more than there are rows). No text is cut: one that is
    longer than a block forms a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one more entry than texts).

    ``separators`` tells for each byte value whether it parts words.
    """
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    stops = np.empty(len(data) + 1, dtype=bool)
    stops[0] = False
    stops[1:] = inside
    stops[1:-1] &= ~inside[1:]
    inner = cuts[cuts > 0]
    stops[inner] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte ranges of ``data`` in rising order; ``fold_case`` reads A-Z as a-z."""
    codes = _FOLDED if fold_case else _CODES
    hashes = np.empty(len(starts), np.uint64)
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _CHUNK)), len(starts)))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        begin, size = starts[low], ends[high - 1] - starts[low]
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[data[begin : begin + size]] * _power_table(_FACTOR, size), out=total[1:])
        at = starts[low:high] - begin
        hashes[low:high] = (total[ends[low:high] - begin] - total[at]) * _power_table(_INVERSE, size + 1)[at]
    return mix(hashes)


def hashed_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each text's first word."""
    starts, ends, first = word_spans(data, offsets, separators)
    return hash_spans(data, starts, ends), first
