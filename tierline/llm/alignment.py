"""How the tokens of two tokenizers match over a corpus, and which matches are usual.

Where tokens of both end at the same byte, the text is cut into groups; each token of the
one is linked with each token of the other in its group. A link is as usual as the number
of documents that have it.

1. Texts are cut at single spaces. Neither tokenizer has tokens across one, so each distinct
   chunk between them is encoded and aligned only once for many texts.
2. An inverted index tells in which documents each pair of tokens is linked. It is built in
   segments of some thousand documents. A pair has a bitmap of the segment's documents, or a
   list of them where that is shorter, and how many links each document has is kept in
   planes, one for each binary digit. Segments have different documents, so a pair's bitmaps
   are merged side by side, and their set bits add up to its number of documents.
3. Each segment then passes the pairs' numbers back along its postings to its documents.

A text without tokens on either side (null, empty, or one that a tokenizer doesn't give back
byte for byte) has no groups and no links. Repeated rows are documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.hash_tables import HashTable, write_table
from tierline.llm.tables import limit_batches, saved
from tierline.llm.words import hash_spans, text_blocks

#: Links and documents of a segment, and chunks that a worker remembers.
SEGMENT_LINKS, SEGMENT_DOCS, MAX_KEPT = 6_000_000, 1 << 16, 500_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]

#: First bytes of characters next to which a space may be part of a longer run of white space.
_WIDE = np.zeros(256, bool)
_WIDE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


@dataclass(frozen=True)
class Tokenizers:
    """The content of a byte-level ``tokenizers`` file, and of a ``sentencepiece`` model that adds a leading space."""

    byte_level: str
    pieces: bytes


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the chunks between single spaces, and each text's first chunk. Empty texts have none."""
    own = np.concatenate([np.full(3, 0x41, np.uint8), data, np.full(1, 0x41, np.uint8)])
    after = own[4:]
    before = _WIDE[own[2:-2]] & (own[2:-2] < 0x80) | (own[1:-3] == 0xC2) | ((own[:-4] >= 0xE1) & (own[:-4] <= 0xE3))
    space = (data == 0x20) & ~_WIDE[after] & ~before
    some = offsets[:-1][np.diff(offsets) > 0]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    space[some] = space[last] = False
    cuts = np.flatnonzero(space)
    starts, ends = np.sort(np.append(some, cuts + 1)), np.sort(np.append(last + 1, cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    total = np.cumsum(sizes)
    return np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)


class Aligner:
    """Both tokenizers, with the groups and links of all chunks that they have met."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        from tokenizers import Tokenizer, decoders, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(tokenizers.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        # The byte-level alphabet, as the tokenizer itself writes each byte: characters with all first and later bytes.
        alphabet = {}
        for text in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]):
            written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0]
            alphabet |= dict(zip(written, text.encode(), strict=True))
        first = [bytes(alphabet.get(c, 0) for c in self.a.id_to_token(k) or "") for k in range(self.a.get_vocab_size())]
        self.size_b = self.b.get_piece_size()
        second = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.tables = [self._table(first), self._table(second)]
        self.digits = self._table([str(k).encode() for k in range(max(len(first), len(second)))])
        self._forget()

    @staticmethod
    def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries' bytes in one array, where each begins, and their sizes."""
        sizes = np.fromiter(map(len, entries), np.int64, len(entries))
        return np.frombuffer(b"".join(entries), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _forget(self) -> None:
        self.keys, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.written: list[bytes] = []
        self.counts = np.empty((0, 4), np.int64)  # as in COUNTS; -1 for chunks that aren't given back
        self.begins = np.empty(0, np.int64)
        self.links = np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        texts = [c.decode("utf-8", "replace") for c in chunks]
        encoded = [[e.ids for e in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], self.b.encode(texts, num_threads=1)]
        whole = np.fromiter((len(c) + 1 for c in chunks), np.int64, len(chunks))
        wanted = np.frombuffer(b"".join(b" " + c for c in chunks), np.uint8)
        good = np.ones(len(chunks), bool)
        sides = []
        for ids, (data, begins, sizes) in zip(encoded, self.tables, strict=True):
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int64, count.sum())
            chunk = np.repeat(np.arange(len(ids)), count)
            same = np.bincount(chunk, sizes[flat], len(ids)) == whole
            kept = same[chunk]
            given = data[_ranges(begins[flat[kept]], sizes[flat[kept]])]
            differ = given != wanted[np.repeat(same, whole)]
            good &= same
            good[np.repeat(np.flatnonzero(same), whole[same])[differ]] = False
            sides.append((flat, chunk, sizes[flat]))
        sides = [tuple(x[good[chunk]] for x in (ids, chunk, sizes)) for ids, chunk, sizes in sides]
        ends = [np.cumsum(sizes) for _, _, sizes in sides]
        common = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(common, e) for e in ends]
        size = [np.bincount(g, minlength=len(common)) for g in group]
        # Every token of A with all those of B in its group.
        partners = size[1][group[0]]
        links = np.repeat(sides[0][0], partners) * self.size_b + sides[1][0][_ranges((np.cumsum(size[1]) - size[1])[group[0]], partners)]
        chunk_of = np.empty(len(common), np.int64)
        chunk_of[group[0]] = sides[0][1]
        counts = [np.bincount(x, minlength=len(chunks)) for x in (sides[0][1], sides[1][1], chunk_of)]
        counts.append(np.bincount(chunk_of, size[0] * size[1], len(chunks)).astype(np.int64))
        # Written as "a1,a2|b1;": a group's tokens of A, then those of B.
        group, side = np.concatenate(group), np.repeat([0, 1], [len(e) for e in ends])
        order = np.argsort(2 * group + side, kind="stable")
        ids, group, side, chunk = (x[order] for x in (np.concatenate([s[0] for s in sides]), group, side, np.concatenate([s[1] for s in sides])))
        data, begins, sizes = self.digits
        stop = np.cumsum(sizes[ids] + 1)
        text = np.full(stop[-1] if len(stop) else 0, ord(","), np.uint8)
        text[_ranges(stop - sizes[ids] - 1, sizes[ids])] = data[_ranges(begins[ids], sizes[ids])]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(ids)]
        text[stop[last] - 1] = np.where(side[last] == 0, ord("|"), ord(";"))
        edges = np.concatenate([[0], np.cumsum(np.bincount(chunk, sizes[ids] + 1, len(chunks)).astype(np.int64))])
        raw = text.tobytes()
        self.written += [raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        table = np.stack(counts, axis=1)
        table[~good] = -1
        begins = len(self.links) + np.cumsum(counts[3]) - counts[3]
        keys, rows = np.concatenate([self.keys, hashes]), np.concatenate([self.rows, len(self.counts) + np.arange(len(chunks))])
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], rows[order]
        self.counts, self.begins, self.links = np.concatenate([self.counts, table]), np.concatenate([self.begins, begins]), np.concatenate([self.links, links])

    def align(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Each text's counts and groups, and for all links the text and the pair of tokens."""
        starts, ends, first = chunk_spans(data, offsets)
        texts = len(offsets) - 1
        distinct, where, chunk = np.unique(hash_spans(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
        if len(self.keys) > MAX_KEPT:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[k] : ends[k]] for k in where[new]])
        row = self.rows[np.searchsorted(self.keys, distinct)][chunk]
        text = np.repeat(np.arange(texts), np.diff(first))
        good = np.diff(first) > 0
        good[text[self.counts[row, 0] < 0]] = False
        row, text = row[good[text]], text[good[text]]
        counts = np.stack([np.bincount(text, self.counts[row, k], texts) for k in range(4)], axis=1).astype(np.int64)
        written, edges = row.tolist(), np.searchsorted(text, np.arange(texts + 1)).tolist()
        groups = [b"".join([self.written[k] for k in written[a:b]])[:-1] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        sizes = self.counts[row, 3]
        return counts, groups, np.repeat(text, sizes), self.links[_ranges(self.begins[row], sizes)]


@lru_cache(maxsize=1)
def aligner(tokenizers: Tokenizers) -> Aligner:
    """One aligner for a worker, which outlives its tasks."""
    return Aligner(tokenizers)


def pack_postings(links: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, bytes, bytes]:
    """Sorted links (pair << 16 | document) as distinct pairs, their numbers of documents, bitmaps and planes.

    A pair in an eighth of a bitmap's bytes has a list of 16-bit numbers instead.
    """
    at = np.flatnonzero(np.append(True, links[1:] != links[:-1])) if len(links) else np.empty(0, np.int64)
    more = np.diff(np.append(at, len(links))) - 1
    pair, doc = links[at] >> 16, (links[at] & 0xFFFF).astype(np.uint16)
    new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else at
    sizes = np.diff(np.append(new, len(pair)))
    width = -(-docs // 8)
    dense = 2 * sizes > width
    bits = np.zeros((dense.sum(), width * 8), bool)
    inside = np.repeat(dense, sizes)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), doc[inside]] = True
    planes = [np.packbits((more >> k & 1).astype(bool)) for k in range(int(more.max()).bit_length() if len(more) else 0)]
    return pair[new], sizes, np.packbits(bits, axis=1).tobytes() + doc[~inside].tobytes(), b"".join(p.tobytes() for p in planes)


def unpack_postings(sizes: np.ndarray, docs: int, bitmaps: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For all postings, pair by pair, the document and its number of links."""
    width = -(-docs // 8)
    dense = 2 * sizes > width
    doc = np.empty(sizes.sum(), np.int64)
    inside = np.repeat(dense, sizes)
    cut = int(dense.sum()) * width
    doc[inside] = np.nonzero(np.unpackbits(np.frombuffer(bitmaps, np.uint8, cut).reshape(-1, width), axis=1))[1] if cut else 0
    doc[~inside] = np.frombuffer(bitmaps, np.uint16, offset=cut)
    links = np.ones(len(doc), np.int64)
    for k, plane in enumerate(np.frombuffer(planes, np.uint8).reshape(-1, max(1, -(-len(doc) // 8)))):
        links += np.unpackbits(plane, count=len(doc)).astype(np.int64) << k
    return doc, links


def build_index(docs: DataFrame, tokenizers: Tokenizers, describe: Callable[[bytes], str] = bytes.decode, text: str = "text") -> DataFrame:
    """The inverted index of all links, stored in the shared folder, with the documents' other columns.

    ``describe`` gets each document's groups, written as ``a1,a2|b1;a3|b2,b3`` with the ids of
    both tokenizers in order, and returns what is kept of them as ``groups``: all, if not given.
    """
    limit_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c not in (text, "groups", "n_best", "count_sum", *COUNTS)]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    members = ", ".join([*(f"`{c}`: {docs.schema[c].dataType.simpleString()}" for c in columns), *(f"{c}: bigint" for c in COUNTS), "groups: string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(shared.value)
        held: list[tuple] = []
        size = rows = 0

        def flush() -> pa.RecordBatch:
            own = [pa.concat_arrays([h[0][k] for h in held]) for k in range(len(columns))]
            counts = np.concatenate([h[1] for h in held])
            texts = pa.array([g for h in held for g in h[2]], pa.string())
            links = np.concatenate([h[3] for h in held])
            links.sort()
            pairs, sizes, *blobs = pack_postings(links, rows)
            entries = pa.StructArray.from_arrays([*own, *map(pa.array, counts.T.copy()), texts], [*columns, *COUNTS, "groups"])
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (entries, pa.array(pairs), pa.array(sizes))]
            return pa.RecordBatch.from_arrays([*lists, *(pa.array([b], pa.binary()) for b in blobs)], ["_docs", "_pairs", "_sizes", "_bitmaps", "_planes"])

        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(len(columns)), 1 << 20):
                if held and (size >= SEGMENT_LINKS or rows + end - row > SEGMENT_DOCS):
                    yield flush()
                    held, size, rows = [], 0, 0
                counts, groups, doc, pairs = both.align(data, offsets)
                held.append(([c.slice(row, end - row) for c in batch.columns[:-1]], counts, [*map(describe, groups)], pairs << 16 | doc + rows))
                size, rows = size + len(pairs), rows + end - row
        if held:
            yield flush()

    source = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`"))
    return saved(source.mapInArrow(run, f"_docs array<struct<{members}>>, _pairs array<bigint>, _sizes array<bigint>, _bitmaps binary, _planes binary"), "link_index")


def pair_counts(index: DataFrame, tokens_b: int) -> DataFrame:
    """For each linked pair (``key``: id of A * ``tokens_b`` + id of B) how many documents link it.

    ``best`` is 1 where no other pair has more documents with the same token of A.
    """
    entries = index.select(F.explode(F.arrays_zip("_pairs", "_sizes")).alias("e")).select(F.col("e._pairs").alias("key"), F.col("e._sizes").alias("size"))
    counts = saved(entries.groupBy("key").agg(F.sum("size").alias("docs")), "pair_counts")
    token = F.expr(f"key DIV {tokens_b}").alias("a")
    # One row for each token of a vocabulary.
    most = counts.groupBy(token).agg(F.max("docs").alias("most"))
    return counts.select("*", token).join(F.broadcast(most), "a").select("key", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def _scores(columns: list[str], table: HashTable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, pairs, sizes = (batch.column(c).slice(row, 1).flatten() for c in ("_docs", "_pairs", "_sizes"))
                sizes = sizes.to_numpy()
                doc, links = unpack_postings(sizes, len(docs), batch.column("_bitmaps")[row].as_py(), batch.column("_planes")[row].as_py())
                values = np.repeat(table.find(pairs.to_numpy().view(np.uint64))[1], sizes, axis=0) * links[:, None]
                sums = np.zeros((2, len(docs)), np.int64)
                for k in (0, 1):
                    np.add.at(sums[k], doc, values[:, k])
                yield pa.RecordBatch.from_arrays([*docs.flatten(), pa.array(sums[1]), pa.array(sums[0])], [*columns, "n_best", "count_sum"])

    return run


def align_documents(docs: DataFrame, tokenizers: Tokenizers, describe: Callable[[bytes], str] = bytes.decode, text: str = "text") -> DataFrame:
    """``docs`` without its text, with each document's tokens, groups and links, and how usual these are.

    ``count_sum`` adds up, over the links, how many documents link the same pair, and
    ``n_best`` counts links to the usual partner of their first token. See ``build_index``
    for ``groups`` and ``describe``.
    """
    import sentencepiece

    tokens_b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces).get_piece_size()
    index = build_index(docs, tokenizers, describe, text)
    table = write_table(pair_counts(index, tokens_b), "pair_table")
    fields = index.schema["_docs"].dataType.elementType
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "n_best bigint, count_sum bigint"])
    return index.mapInArrow(_scores(fields.names, table), schema)
