"""A toxicity classifier: logistic regression over hashed word features, fitted by FTRL-proximal.

The features of a text are its distinct words, pairs of neighbours, and pairs with one word
between (skip-grams), each hashed to one of ``2 ** bits`` weights. Words are lower-cased
and lose punctuation at their ends. FTRL keeps a learning rate for each weight and its L1
term leaves most weights at zero, so a model is a short list of indices and weights, which
Spark ships with the scoring function.

Fitting is sequential by nature, so it runs in one task, over the features of a bounded
sample: at most ``max_rows`` distinct labelled texts, the first by a hash of the text. If they
have over ``max_chars`` characters in total, the longest are left out. Copies count once, as
toxic if one of them is marked so. Scoring reads every whole text. Rows without a label or text are not learned from;
with no rows to learn from, every text scores one half. Null and empty texts score what the
intercept alone gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import limit_batches, saved
from tierline.llm.words import hash_spans, mix, text_blocks, word_spans

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that aren't zero, by rising index."""

    bits: int
    intercept: float
    indices: np.ndarray
    weights: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a block, ordered by text."""
    starts, ends, first = word_spans(data, offsets)
    starts, ends = starts.copy(), ends.copy()
    for _ in range(3):
        starts += _PUNCTUATION[data[starts]] & (starts < ends - 1)
        ends -= _PUNCTUATION[data[ends - 1]] & (starts < ends - 1)
    words = hash_spans(data, starts, ends)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.int64), np.diff(first))
    found = [(text << bits) | (words >> np.uint64(64 - bits)).astype(np.int64)]
    for gap in (1, 2):
        near = np.flatnonzero(text[gap:] == text[:-gap])
        pair = mix(words[near] * np.uint64(2 * gap + 1) + words[near + gap])
        found.append((text[near] << bits) | (pair >> np.uint64(64 - bits)).astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> bits, pairs & ((1 << bits) - 1)


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray, bits: int, epochs: int, alpha: float, beta: float, l1: float, l2: float) -> ToxicityModel:
    """Go over all texts ``epochs`` times, one text a step; each is an array of its features.

    The last feature, ``1 << bits``, is the intercept. It belongs to every text and has no L1.
    """
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        push, penalty = z[at], np.where(at < 1 << bits, l1, 0.0)
        return np.where(np.abs(push) <= penalty, 0, (np.sign(push) * penalty - push) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(labels)):
            at = texts[k]
            w, seen = weights(at), n[at]
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * w
            n[at] = seen + g * g
    kept = np.flatnonzero(np.abs(z[:-1]) > l1)
    return ToxicityModel(bits, float(weights(np.array([1 << bits]))[0]), kept, weights(kept))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int, max_chars: int) -> DataFrame:
    """At most ``max_rows`` distinct labelled texts of ``max_chars`` characters in total: columns ``h`` (hash), ``text`` and ``label``.

    Only hashes meet the labels; the texts that they choose are then picked from ``docs``.
    """
    marks = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
    source = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.xxhash64(text).alias("h"), F.length(text).cast("long").alias("size"), F.col(text).alias("text"))
    marked = saved(source.select("_key", "h", "size").join(marks, "_key"), "labelled")
    share = 1.2 * max_rows / max(marked.agg(F.approx_count_distinct("h", 0.02)).first()[0], 1)
    near = marked.filter(F.col("h") < int((share - 0.5) * 2**64)) if share < 1 else marked
    first = near.groupBy("h").agg(F.min("_key").alias("_key"), F.max("label").alias("label"), F.max("size").alias("size")).orderBy("h").limit(max_rows)
    # These are no more than max_rows short rows, so one task can add up their sizes.
    chosen = first.withColumn("total", F.sum("size").over(Window.orderBy("size", "h"))).filter(F.col("total") <= max_chars).select("h", "_key", "label")
    return source.drop("size").join(F.broadcast(chosen), ["_key", "h"]).groupBy("h").agg(F.first("text").alias("text"), F.first("label").alias("label"))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label", max_rows: int = 20_000, max_chars: int = 60_000_000,
    bits: int = 22, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0,
) -> ToxicityModel:
    """Fit a model to those ``docs`` that ``labels`` has under their ``key``; ``label`` is 0 or 1."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1), 1 << 20):
                at, feature = text_features(data, offsets, bits)
                last = np.searchsorted(at, np.arange(1, end - row + 1))
                found = np.insert(feature.astype(np.int32), last, 1 << bits)
                ends = np.append(0, last + np.arange(1, end - row + 1)).astype(np.int32) * 4
                blobs = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row), blobs], ["h", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(0)]
            labels += batch.column(1).to_pylist()
        model = fit_ftrl(texts, np.array(labels, float), bits, epochs, alpha, beta, l1, l2)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.indices, 1 << bits)), pa.array(np.append(model.weights, model.intercept))], ["i", "w"])

    limit_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, key, text, label, max_rows, max_chars).mapInArrow(features, "h bigint, label int, features binary")
    # The bounded sample goes to one task, in an order that makes runs repeatable.
    ordered = sample.repartition(1).sortWithinPartitions("h").select("features", "label")
    found = sorted(tuple(r) for r in ordered.mapInArrow(fit, "i bigint, w double").collect())
    indices, weights = zip(*found[:-1], strict=True) if len(found) > 1 else ((), ())
    return ToxicityModel(bits, found[-1][1] if found else 0.0, np.array(indices, np.int64), np.array(weights, float))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with each whole text's probability of being toxic in the column ``into``.

    The text itself is left out unless ``keep_text``.
    """
    docs = docs.drop(into)
    limit_batches(docs.sparkSession)
    place = docs.columns.index(text)
    others = [c for c in docs.columns if keep_text or c != text]
    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if keep_text or f.name != text), f"`{into}` double"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << model.bits)
        weights[model.indices] = model.weights
        for batch in batches:
            scores = [np.empty(0)]
            for row, end, data, offsets in text_blocks(batch.column(place), 1 << 20):
                at, feature = text_features(data, offsets, model.bits)
                total = np.bincount(at, weights[feature], end - row) + model.intercept
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            columns = [c for k, c in enumerate(batch.columns) if keep_text or k != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], [*others, into])

    return docs.mapInArrow(run, ", ".join(fields))
