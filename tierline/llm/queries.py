"""Named corpus jobs over the tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import alignment, collocations, host_quality, jaccard_join, line_dedup, mixture, ngram_lm, packing, personal_data, phrase_index, shards, toxicity, vector_search
from tierline.session import new_run_folder
from tierline.sources.tables import read_source


def fold_of(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, by remainder."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a Kneser-Ney model of six sevenths of them."""
    docs = read_source(spark, folder, "documents").select("doc_id", (fold_of(F.col("doc_id"), 7) == 2).alias("held_out"), "text")
    model = ngram_lm.train(docs.filter(~F.col("held_out")), new_run_folder(spark, "ngram_lm"))
    return ngram_lm.score(docs, model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a classifier that learns from two folds of three."""
    docs = read_source(spark, folder, "documents").select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "text")
    model = toxicity.train(docs.filter(~F.col("held_out")), read_source(spark, folder, "labels"), label="toxic")
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that over a twentieth of their source's pages carry."""
    return line_dedup.drop_boilerplate(read_source(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents measured, and judged by themselves and by the sources that they come from."""
    docs = read_source(spark, folder, "documents").select("doc_id", "source", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return host_quality.judge(docs).select("doc_id", *columns, "source", "host_failure_rate")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, and how much of each common kind.

    ``base_sha256`` is a digest of the spans of the common kinds, to compare runs by.
    """
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    base = ["email", "ip", "card", "phone"]
    found = personal_data.find_spans(docs).select("doc_id", "spans")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(line(of(base)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), line("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents cut and packed into sequences of 4096 tokens, with a digest of each piece's ids.

    ``vocabulary`` is the path of a tokenizers file; ``$TOKENIZER_DIR/word_bpe_49k.json`` if not given.
    """
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, read_vocabulary(vocabulary), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizers file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding by inner product, on components in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_source(spark, folder, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))
    found = vector_search.nearest(rows, "vec_id % 20 = 0", 20, id_column="vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    placed = shards.assign_shards(docs, 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def domain_of(source: str) -> Column:
    """A source's domain: its name without the number at its end."""
    return F.regexp_replace(source, "[0-9]+$", "")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mixture over domains, languages and sources takes, by epoch."""
    docs = read_source(spark, folder, "documents").withColumn("domain", domain_of("source"))
    return mixture.mix_sources(docs, ["domain", "lang", "source"]).select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near copies that they belong to."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs).drop("_row", "_group")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with how many of their words stand in passages of ten or more that a benchmark item has too.

    ``n_close_items`` counts the items of which ten words in a row stand within twelve words, in any order.
    """
    index = phrase_index.build_index(read_source(spark, folder, "documents").select("doc_id", "text"))
    found = phrase_index.find_phrases(index, read_source(spark, folder, "benchmark"), width=10, reach=12)
    items = lambda exact: F.array_distinct(F.transform(F.filter("passages", lambda p: p["exact"] == exact), lambda p: p["item_id"].cast("string")))
    spans = F.array_sort(F.transform(F.filter("passages", lambda p: p["exact"]), lambda p: F.struct(p["start"].alias("start"), (p["start"] + p["n_words"]).alias("end"))))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    add = lambda seen, s: F.struct((seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"), F.greatest(s["end"], seen["end"]).alias("end"))
    measured = found.select("doc_id", "n_words", F.aggregate(spans, nothing, add)["n"].alias("n_hit"), F.array_sort(items(True)).alias("_items"), F.size(items(False)).cast("long").alias("n_close_items"))
    return measured.select("doc_id", "n_words", "n_hit", F.size("_items").cast("long").alias("n_items"), F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_close_items")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words, of those that occur a hundred times."""
    return collocations.collocations(read_source(spark, folder, "documents").select("lang", "text"))


def token_links(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in each document, with a digest of the groups.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; ``$TOKENIZER_DIR`` if not given.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    both = alignment.Tokenizers((files / "byte_bpe_50k.json").read_text(), (files / "piece_bpe_32k.model").read_bytes())
    digest = lambda groups: hashlib.sha256(groups).hexdigest() if groups else ""
    found = alignment.align_documents(read_source(spark, folder, "documents").select("doc_id", "text"), both, digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
