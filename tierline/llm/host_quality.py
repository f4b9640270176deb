"""Quality rules for documents and for the hosts that they come from.

A document fails when it is very short or when much of it repeats itself. A host's failure
rate is shrunk towards the rate of all hosts by a beta prior that is fitted to the hosts
themselves: a host with few pages needs more than a few failures to be rejected. All pages
of a rejected host are dropped, the others are judged on their own.

A null text has no words and fails. A null host is a host of its own. Without hosts to
compare, the prior weighs as much as ten pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.tables import saved

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5


def _covered(positions: str) -> Column:
    """How many words the windows that start at these sorted positions cover."""
    following = lambda i: F.coalesce(F.get(positions, i + 1), F.lit(1 << 30))
    widths = F.transform(positions, lambda at, i: F.least(F.lit(WINDOW), following(i) - at))
    return F.aggregate(widths, F.lit(0), lambda total, width: total + width)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts that tell its quality, over the whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of #*$%&|<>),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in runs of five words that the text has more than once).
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(source, "\n"), lambda line: line.rlike(NOT_SPACE))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    words = docs.select(
        *others,
        F.array_remove(F.split(source, SPACE), "").alias("_words"),
        lines.alias("_lines"),
        F.length(F.regexp_replace(source, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    runs = words.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, run).alias("_runs"),
    )
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    numbered = F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = runs.withColumn("_ordered", F.when(repeats, F.sort_array(numbered))).drop("_runs")
    same = lambda x, i: F.coalesce(F.get("_ordered", i)["h"] == x["h"], F.lit(False))
    again = F.filter("_ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    found = ordered.withColumn("_at", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_ordered")
    return found.withColumn("n_repeat_words", F.coalesce(_covered("_at"), F.lit(0)).cast("long")).drop("_at")


def host_rates(measured: DataFrame, host: str, failed: str) -> DataFrame:
    """Each host's pages, failures and shrunk failure rate."""
    hosts = measured.groupBy(host).agg(F.count("*").alias("pages"), F.count_if(failed).alias("failures"))
    rate = F.col("failures") / F.col("pages")
    row = hosts.agg(F.count("*"), F.sum("failures") / F.sum("pages"), F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("pages"))).first()
    n, overall, mean, spread, sampling = row
    strength = 10.0
    if n > 1 and 0 < mean < 1:
        # Part of the spread comes from hosts with few pages; only the rest tells how hosts differ.
        own = max(spread - mean * (1 - mean) * sampling, 1e-6)
        strength = min(max(mean * (1 - mean) / own - 1, 1.0), 1000.0)
    shrunk = (F.col("failures") + strength * (overall or 0.0)) / (F.col("pages") + strength)
    return hosts.withColumn("failure_rate", shrunk)


def judge(docs: DataFrame, host: str = "source", text: str = "text", min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """``docs`` without its text, measured, with ``base_failed``, ``host_failure_rate`` and ``kept``."""
    docs = docs.drop("base_failed", "host_failure_rate", "kept")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = saved(text_measures(docs, text).withColumn("base_failed", failed), "text_measures")
    rates = host_rates(measured, host, "base_failed").select(F.col(host).alias("_host"), F.col("failure_rate").alias("host_failure_rate"))
    joined = measured.join(rates, measured[host].eqNullSafe(rates["_host"]), "left").drop("_host")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_rate))
