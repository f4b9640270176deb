"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before has kept, and the folder of the source tables. All but the last return documents
with the columns that they came with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import jaccard_join, line_dedup, mixture, packing, toxicity
from tierline.llm.queries import domain_of, read_vocabulary
from tierline.llm.tables import saved
from tierline.sources.tables import read_source

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier gives a toxicity under 0.7. It learns from the ``labels`` table."""
    model = toxicity.train(docs, read_source(spark, folder, "labels"), label="toxic")
    return toxicity.score(docs, model, into="_toxicity", keep_text=True).filter(F.col("_toxicity") < TOXIC).drop("_toxicity")


def _own_columns(docs: DataFrame, added: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(docs)`` with the columns of ``docs``, also those that are named like one that the operator adds."""
    own = {c: f"_own_{c}" if c in added else c for c in docs.columns}
    return operator(docs.withColumnsRenamed(own)).select(*[F.col(f"`{name}`").alias(c) for c, name in own.items()])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many pages of their source carry. ``n_chars``, where there is one, follows."""

    def cleaned(rows: DataFrame) -> DataFrame:
        found = line_dedup.drop_boilerplate(rows)
        if "n_chars" not in rows.columns:
            return found
        changed = F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        return found.withColumn("n_chars", changed)

    return _own_columns(docs, ["dropped_lines"], cleaned)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mixture's proportions: all of them once, those of small sources partly again."""
    mixed = lambda rows: mixture.mix_sources(rows.withColumn("_domain", domain_of("source")), ["_domain", "lang", "source"])
    return _own_columns(docs, ["n_tokens", "epoch"], mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, one row for each piece of a document."""
    return packing.pack_documents(docs.select("doc_id", "text"), read_vocabulary(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
