"""Collocations against brute force, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tierline.llm import collocations
from tierline.llm.collocations import Summary


def _rows():
    """Made-up texts in three languages, with repeated rows, nulls and a phrase that always occurs whole."""
    rng = np.random.default_rng(5)
    rows = []
    for lang in ("en", "de", None):
        for size in rng.integers(0, 300, 12):
            words = rng.choice(["a", "B", "c", "é", "once upon a time", "x.", "y,z", "\t", "\n", f"rare{size}"], size)
            rows.append((lang, " ".join(words)))
    return [*rows, rows[0], ("en", None), ("en", ""), (None, "..."), ("und", "a b a b"), ("fr", None)]


def _expected(rows, least, top):
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").replace("B", "b")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    found = []
    for lang, own in counts.items():
        often = {p: n for p, n in own.items() if n >= least}
        inner = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= n}
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and p not in inner:
                score, _, l, r = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("counters", [5, 2_000_000])
def test_collocations(spark, counters):
    rows = _rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = collocations.collocations(docs, min_count=12, top=15, least_counters=counters)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 12, 15)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 3 * 10**15
    rows = [("en", None, 0, n), ("en", "p", 1, n // 7), ("en", "q", 1, n // 11), ("en", "p q", 2, n // 13)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, count bigint")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts)
    assert collocations.collocations(counts).first().score == 1000 * (n // 13) * n // ((n // 7) * (n // 11))


def test_a_summary_keeps_all_frequent_keys():
    rng = np.random.default_rng(3)
    keys = rng.zipf(1.3, 50_000).astype(np.uint64) % np.uint64(20_000)
    summary = Summary(100, 10)
    for part in np.split(keys, 100):
        summary.add(*np.unique(part, return_counts=True))
    distinct, counts = np.unique(keys, return_counts=True)
    assert set(distinct[counts >= 100]) <= set(summary.frequent()) and summary.lowered < 100 and len(summary.keys) < len(distinct)


class _AllPhrases:
    """A table of possible phrases that lacks none."""

    def find(self, keys):
        return np.ones(len(keys), bool), np.zeros((len(keys), 0), np.int64)


def _passed_on(texts):
    """What a task that reads each of the texts by itself passes on: (language, phrase, count)."""
    batches = [pa.RecordBatch.from_arrays([pa.array([lang], pa.utf8()), pa.array([text], pa.utf8())], ["lang", "text"]) for lang, text in texts]
    run = collocations._count(range(1, 6), dict.fromkeys((1, 2, 3), _AllPhrases()), 2)
    return [(e["lang"], e["phrase"], e["count"]) for b in run(iter(batches)) for part in b.column("entries").to_pylist() for e in part]


def test_phrases_that_come_again_are_passed_on_once(monkeypatch):
    monkeypatch.setattr(collocations, "FLUSH_PHRASES", 400)
    found = _passed_on([("en", "one two three")] * 100)
    phrases = ["one", "two", "three", "one two", "two three", "one two three"]
    assert Counter(found) == Counter([("en", None, 300), *[("en", p, 100) for p in phrases]])


def test_many_different_phrases_are_passed_on_in_parts(monkeypatch):
    monkeypatch.setattr(collocations, "FLUSH_PHRASES", 400)
    # Made-up texts with words of their own, one that comes again, an empty and a null one.
    texts = [*[("en", f"w{k} often") for k in range(60)], ("en", ""), ("en", None), (None, "often")]
    found, counts = _passed_on(texts), Counter()
    for lang, phrase, count in found:
        counts[lang, phrase] += count
    own = {("en", p): 1 for k in range(60) for p in (f"w{k}", f"w{k} often")}
    assert counts == own | {("en", "often"): 60, ("en", None): 120, ("und", "often"): 1, ("und", None): 1}
    assert len(found) > len(counts)
