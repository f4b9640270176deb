"""Mixing sources to target weights, by budgets that flow down a tree.

The tree's levels are columns, such as domain, language and source; its leaves are the
combinations that occur. A node shares its token budget among its children by weight. A
child that can't use its share, even when its texts are repeated ``max_epochs`` times,
leaves the rest to its siblings, and only what none of them can use goes to the level above.
A leaf takes its documents in a seeded order, a new one for each epoch, until its budget is
used: whole epochs first, then the shortest prefix of the next one that reaches the budget.

Weights may be given for any path of the tree; others follow from the node's tokens to the
power of ``exponent``, which lifts small sources. Without a total, the budget is the least
that takes every document once, so that nothing is lost and small sources are repeated.

Null values form leaves of their own. Null and empty texts have no tokens and come with
every whole epoch. Repeated rows have one place in the order and are taken together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.tables import broadcast_if_small, saved


def word_count(text: str) -> Column:
    """Words between white space."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def _node(levels: Sequence[str]) -> Column:
    """A number for the path of values in ``levels``; the top has 0."""
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in levels]) if levels else F.lit(0).cast("long")


def share(children: DataFrame) -> DataFrame:
    """``children`` with ``given``: their parent's ``budget`` divided by ``weight``, where none gets more than its ``capacity``.

    Those that reach their capacity first, per weight, are filled first. With each of them full, the
    rest has ``rate`` tokens for each unit of weight. The rate rises as long as children
    get full and falls afterwards, so the highest one is that at which the budget is used up.
    Children without weight take what is left over.
    """
    filled = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    siblings, order = Window.partitionBy("_parent"), [filled, F.col("_node")]
    before = siblings.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = siblings.orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("budget") - (F.sum("capacity").over(before) - F.col("capacity"))
    ranked = children.withColumn("_left", left).withColumn("_weights", F.sum("weight").over(after))
    rate = F.max(F.when(F.col("_weights") > 0, F.col("_left") / F.col("_weights"))).over(siblings)
    wanted = F.when(F.col("weight") > 0, F.col("weight") * rate).otherwise(F.col("_left"))
    return ranked.withColumn("given", F.greatest(F.lit(0.0), F.least("capacity", wanted))).drop("_left", "_weights")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], exponent: float, total: float | None, max_epochs: int) -> DataFrame:
    """``leaves`` with ``budget``, the tokens to take of each. They have their paths in ``levels``, as text, and ``tokens``.

    ``weights`` may name inner nodes too. Budgets go down the tree one level at a time, as tables, so
    a tree can have any number of leaves. A node's children meet in one task, as a few numbers each.
    """
    spark, tree = leaves.sparkSession, []
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
        weight = F.pow("tokens", F.lit(float(exponent)))
        own = [(list(node), float(w)) for node, w in weights.items() if len(node) == depth]
        if own:
            nodes = nodes.join(spark.createDataFrame(own, "_path array<string>, _weight double"), F.array(*path) == F.col("_path"), "left")
            weight = F.coalesce("_weight", weight)
        nodes = nodes.select(_node(path[:-1]).alias("_parent"), _node(path).alias("_node"), "tokens", weight.alias("weight"), (F.col("tokens") * max_epochs).alias("capacity"))
        tree.append(saved(nodes, "mixture_nodes"))
    if total is None:
        part = None
        for nodes in tree:
            parts = nodes.withColumn("_whole", F.sum("weight").over(Window.partitionBy("_parent"))).filter("weight > 0")
            parts = parts.withColumn("_above", F.lit(1.0)) if part is None else parts.join(part.select("_parent", "_above"), "_parent")
            part = parts.select(F.col("_node").alias("_parent"), (F.col("_above") * F.col("weight") / F.col("_whole")).alias("_above"), "tokens")
        total = part.agg(F.max(F.col("tokens") / F.col("_above"))).first()[0] or 0.0
    most = tree[0].agg(F.sum("capacity")).first()[0] or 0.0
    budget = None
    for nodes in tree:
        funded = nodes.withColumn("budget", F.lit(float(min(total, most)))) if budget is None else nodes.join(budget, "_parent")
        budget = share(funded).select(F.col("_node").alias("_parent"), F.col("given").alias("budget"))
    return leaves.withColumn("_parent", _node(levels)).join(budget, "_parent").drop("_parent")


def mix_sources(
    docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float] | None = None, exponent: float = 0.9,
    total_tokens: float | None = None, max_epochs: int = 4, seed: int = 0, text: str = "text",
) -> DataFrame:
    """The chosen rows of ``docs``, once for each epoch that takes them, with ``n_tokens`` and ``epoch`` (from 0)."""
    docs = docs.drop("n_tokens", "epoch")
    levels, columns = list(levels), [F.col(f"`{c}`") for c in docs.columns]
    leaf = F.xxhash64(*[F.struct(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in levels]).alias("_leaf")
    row = F.xxhash64(*[c.cast("string") for c in columns]).alias("_row")
    marked = docs.select(*columns, leaf, row, word_count(text).alias("n_tokens"))
    rows = saved(marked.select(*[F.col(f"`{c}`").cast("string").alias(f"_level{k}") for k, c in enumerate(levels)], "_leaf", "_row", "n_tokens"), "mixture_rows")
    names = [f"_level{k}" for k in range(len(levels))]
    leaves = saved(rows.groupBy("_leaf", *names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")), "mixture_leaves")
    wanted, there = F.col("budget"), F.col("tokens")
    # A budget within a token of whole epochs means whole epochs.
    epochs = F.when(there > 0, F.floor((wanted + 1) / there)).otherwise(1).cast("int")
    rest = F.when(there > 0, F.greatest(F.lit(0.0), wanted - epochs * there)).otherwise(0.0)
    budgets = leaf_budgets(leaves, names, weights or {}, exponent, total_tokens, max_epochs)
    plan = broadcast_if_small(saved(budgets.select("_leaf", epochs.alias("_epochs"), rest.alias("_rest")), "mixture_plan"))
    place = F.xxhash64("_row", "_epochs", F.lit(seed))
    bits = max(10, ((leaves.agg(F.max("rows")).first()[0] or 1) // 500).bit_length())
    ordered = rows.join(plan, "_leaf").filter(F.col("_rest") >= 1).select("_leaf", "_rest", "n_tokens", place.alias("_place"), F.shiftright(place, 64 - bits).alias("_slice"))
    slices = ordered.groupBy("_leaf", "_slice", "_rest").agg(F.sum("n_tokens").alias("_tokens"))
    before = F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_slice")) - F.col("_tokens")
    cut = slices.withColumn("_before", before).filter((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_tokens") >= F.col("_rest")))
    near = ordered.join(cut.select("_leaf", "_slice", "_before"), ["_leaf", "_slice"])
    reached = F.col("_before") + F.sum("n_tokens").over(Window.partitionBy("_leaf", "_slice").orderBy("_place")) >= F.col("_rest")
    last = near.withColumn("_reached", reached).filter("_reached").groupBy("_leaf").agg(F.min("_place").alias("_last"))
    last = broadcast_if_small(saved(last, "mixture_ends"))
    taken = F.col("_epochs") + F.when(place <= F.col("_last"), 1).otherwise(0)
    return (
        marked.join(plan, "_leaf").join(last, "_leaf", "left").withColumn("_taken", taken).filter("_taken > 0")
        .select(*columns, "n_tokens", F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)).alias("epoch"))
    )
