"""Token links against brute force, on made-up texts with unusual spaces, marks and bytes."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tierline.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def _texts():
    """Made-up texts; some have characters that stand for spaces or that look like special tokens."""
    odd = ["", None, " ", "a", " lead and trail ", "two  spaces   three", "a \n b\n\n c\t d", "no break   space", "wide　  space", "a ▁ b", "x▁y",
           "<|endoftext|> <s> </s> <unk> <0x41>", "café 中文 \U0001f600\U0001f468‍\U0001f469 אก￦", "nul \x00 \x7f end", "don't it's we'll", "café x", "-- ..., !? 12345 3.14"]
    rng = np.random.default_rng(2)
    words = ["thing", "thth", "zwieback", "Xq", "re-do", "1,000", "über", "\n", "naïve"]
    return [*odd, *(" ".join(rng.choice(words, size)) for size in (5, 50, 5000)), odd[4]]


def _tokens(a, b, text):
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [k for k in range(256) if k not in letters]
    letter = {chr(k): k for k in letters} | {chr(256 + n): k for n, k in enumerate(others)}
    first = [(k, bytes(letter[c] for c in a.id_to_token(k))) for k in a.encode(f" {text}", add_special_tokens=False).ids]
    piece = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    return first, [(k, piece(k)) for k in b.encode(text)]


def _groups(first, second):
    """Tokens of both sides, cut wherever both end."""
    groups, own, ends = [], ([], []), [0, 0]
    while first or second:
        side = 0 if ends[0] <= ends[1] and first or not second else 1
        token, data = (first, second)[side].pop(0)
        own[side].append(token)
        ends[side] += len(data)
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.parametrize("segment_links", [50, 6_000_000])
def test_links(spark, monkeypatch, segment_links):
    monkeypatch.setattr(alignment, "SEGMENT_LINKS", segment_links)
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, n_a string").coalesce(2)
    both = alignment.Tokenizers((FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    found = {r.doc_id: r for r in alignment.align_documents(docs, both).collect()}
    a, b = Tokenizer.from_str(both.byte_level), sentencepiece.SentencePieceProcessor(model_proto=both.pieces)
    a.encode_special_tokens = True
    links, expected = {}, {}
    for k, text in enumerate(texts):
        first, second = _tokens(a, b, text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (first, second)):
            first, second = [], []
        expected[k] = [len(first), len(second)]
        groups = _groups(first, second)
        links[k] = Counter((x, y) for own in groups for x in own[0] for y in own[1])
        expected[k] += [len(groups), links[k].total(), ";".join("|".join(",".join(map(str, side)) for side in own) for own in groups)]
    docs_of = Counter(pair for own in links.values() for pair in own)
    most = defaultdict(int)
    for (x, _), count in docs_of.items():
        most[x] = max(most[x], count)
    assert len(found) == len(texts) and expected[texts.index("a ▁ b")][0] == 0
    for k, own in links.items():
        r = found[k]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups] == expected[k], texts[k]
        assert r.count_sum == sum(n * docs_of[pair] for pair, n in own.items())
        assert r.n_best == sum(n for pair, n in own.items() if docs_of[pair] == most[pair[0]])


def test_no_documents(spark):
    both = alignment.Tokenizers((FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    assert alignment.align_documents(spark.createDataFrame([], "doc_id bigint, text string"), both).count() == 0
    assert alignment.align_documents(spark.createDataFrame([(1, None)], "doc_id bigint, text string"), both).first().n_links == 0


def test_postings_come_back():
    rng = np.random.default_rng(0)
    links = np.sort(np.concatenate([rng.integers(0, 90, 5000) ** 2 << 16 | rng.integers(0, 300, 5000), np.full(1000, 7 << 16 | 299)]))
    pairs, sizes, *blobs = alignment.pack_postings(links, 300)
    doc, count = alignment.unpack_postings(sizes, 300, *blobs)
    assert np.array_equal(np.repeat(np.repeat(pairs, sizes) << 16 | doc, count), links)
