"""Phrase search against brute force, on small made-up texts with nulls, repeats and empty texts."""

import re

import numpy as np
import pytest

from tierline.llm import phrase_index

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, item_id string, n_words string"


def _texts():
    """Made-up texts over a small vocabulary, so that windows are found in many places."""
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(list("abcdefgé"), size)) for size in rng.integers(0, 400, 40)]
    return [*texts, texts[3], "", None, "A. b, C!", "--", " ".join(rng.choice(list("abcd"), 20_000))]


def _passages(text, phrase, width):
    """Words of the text that a window of the phrase covers."""
    words, wanted = WORDS.findall((text or "").lower()), WORDS.findall((phrase or "").lower())
    size = min(width, len(wanted))
    windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
    return {p for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows for p in range(k, k + size)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "clash", None) for k, t in enumerate(_texts())] + [(None, "a b c", "clash", "x")], DOCS)


def _phrases(spark):
    texts = _texts()
    rows = [(1, texts[0]), (2, "a b c"), (2, "a b c"), (3, ""), (4, None), (None, "d e f a"), (6, "unseen words only"), (7, texts[5]), (8, texts[5][:21])]
    return spark.createDataFrame(rows, "item_id bigint, text string"), rows


@pytest.mark.parametrize("small", [False, True])
def test_exact_passages(spark, docs, monkeypatch, small):
    if small:  # many segments, pieces and blocks
        for name, size in (("SEGMENT_WORDS", 300), ("PIECE_WORDS", 7), ("BLOCK_WORDS", 100), ("_CANDIDATES", 50)):
            monkeypatch.setattr(phrase_index, name, size)
    phrases, rows = _phrases(spark)
    found = phrase_index.find_phrases(phrase_index.build_index(docs.coalesce(2)), phrases, width=5).collect()
    texts = dict(enumerate(_texts())) | {None: "a b c"}
    assert sorted(str(r.doc_id) for r in found) == sorted(map(str, texts))
    for r in found:
        assert r.n_words == len(WORDS.findall((texts[r.doc_id] or "").lower())) and r.item_id == "clash"
        for item in {i for i, _ in rows}:
            covered = {k for p in r.passages if p.item_id == item for k in range(p.start, p.start + p.n_words)}
            assert covered == set().union(*(_passages(texts[r.doc_id], t, 5) for i, t in rows if i == item))


def test_close_words(spark, docs):
    texts = ["x one two three y", "x three z one q two", "one two x y z q r s three", "two one", "one one two two three"]
    index = phrase_index.build_index(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    phrases = spark.createDataFrame([("p", "one two three")], "item_id string, text string")
    found = {r.doc_id: [(p.start, p.n_words, p.exact) for p in r.passages] for r in phrase_index.find_phrases(index, phrases, reach=5).collect()}
    assert found == {0: [(1, 3, True)], 1: [(1, 5, False)], 2: [], 3: [], 4: [(1, 4, False)]}


def test_nothing_to_find(spark, docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert {len(r.passages) for r in phrase_index.find_phrases(phrase_index.build_index(docs), none).collect()} == {0}
    assert phrase_index.find_phrases(phrase_index.build_index(docs.limit(0)), _phrases(spark)[0]).count() == 0
