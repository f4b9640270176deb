"""Token ids of whole Arrow text columns, with each distinct word encoded only once.

The vocabulary must treat words apart, as those do that split at white space first. A word
of plain letters, digits and punctuation is looked up in pieces (runs of letters, single
digits, runs of punctuation); any other word as it stands. What the tokenizer gives for a
piece is kept for later texts, so its cost follows the number of distinct words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tierline.llm.words import hash_spans, word_spans

#: Pieces kept; beyond that a worker forgets them all and starts anew.
MAX_KEPT = 3_000_000

_LETTER, _DIGIT, _OTHER = 1, 2, 3
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT
#: Bytes whose words are encoded as they stand: beyond ASCII, control characters and the apostrophe.
_SPECIAL = np.ones(256, bool)
_SPECIAL[33:127] = False
_SPECIAL[39] = True


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all pieces, and each text's first piece."""
    starts, ends, _ = word_spans(data, offsets)
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    odd = _SPECIAL[data]
    odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    total = np.concatenate([[0], np.cumsum(odd)])
    plain = total[ends] == total[starts]
    kind = _KIND[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[plain]] += 1
    np.subtract.at(inside, ends[plain], 1)
    cut &= np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    cut[starts] = True
    begins = np.flatnonzero(cut)
    word = np.searchsorted(starts, begins, side="right") - 1
    stops = np.minimum(np.append(begins[1:], len(data)), ends[word])
    hashes = np.empty(len(begins), np.uint64)
    simple = plain[word]
    if simple.any():
        hashes[simple] = hash_spans(data, begins[simple], stops[simple])
    if not simple.all():
        hashes[~simple] = hash_spans(data, begins[~simple], stops[~simple], fold_case=False) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
    return begins, stops, hashes, np.searchsorted(begins, offsets)


class PieceEncoder:
    """A tokenizer with the ids of all pieces that it has met."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self._forget()

    def _forget(self) -> None:
        none = np.empty(0, np.int64)
        self.known = [(np.empty(0, np.uint64), none, none)] * 2  # many pieces, and the latest few
        self.pool = np.empty(1 << 20, np.uint32)
        self.used = 0

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces' ids begin in the pool, and how many; -1 for unknown pieces."""
        at, size = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        for keys, begins, sizes in self.known:
            if len(keys):
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[place] == hashes
                at[hit], size[hit] = begins[place[hit]], sizes[place[hit]]
        return at, size

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoding = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(lengths) - lengths
        word = np.searchsorted(begins, np.fromiter((o[0] for o in encoding.offsets), np.int64, len(ids)), side="right") - 1
        sizes = np.bincount(word, minlength=len(words))
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        new = (hashes, self.used + np.cumsum(sizes) - sizes, sizes)
        self.used += len(ids)
        many, few = self.known
        few = self._merged(few, new)
        self.known = [self._merged(many, few), (few[0][:0], few[1][:0], few[2][:0])] if 4 * len(few[0]) > len(many[0]) else [many, few]

    @staticmethod
    def _merged(a: tuple, b: tuple) -> tuple:
        order = np.argsort(np.concatenate([a[0], b[0]]), kind="stable")
        return tuple(np.concatenate([x, y])[order] for x, y in zip(a, b, strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, ``end_id`` after each, and the texts' offsets in them."""
        starts, ends, hashes, first = pieces(data, offsets)
        distinct, where, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known[0][0]) > MAX_KEPT:
            self._forget()
        at, size = self._find(distinct)
        new = np.flatnonzero(at < 0)
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[k] : ends[k]].decode("utf-8", "replace") for k in where[new]])
            at, size = self._find(distinct)
        at, size = at[piece], size[piece]
        before = np.concatenate([[0], np.cumsum(size)])
        texts = np.arange(len(offsets))
        found = before[first] + texts
        ids = np.full(before[-1] + len(texts) - 1, end_id, np.uint32)
        mask = np.ones(len(ids), bool)
        mask[found[1:] - 1] = False
        ids[mask] = self.pool[np.repeat(at - before[:-1], size) + np.arange(before[-1])]
        return ids, found


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> PieceEncoder:
    """One encoder for a worker, which outlives its tasks."""
    return PieceEncoder(vocabulary)
