"""Data-quality rules (expectations) and declared model tests.

A rule is a named SQL boolean and an action:

* ``WARN`` keeps every row and counts violations,
* ``DROP`` removes violating rows,
* ``FAIL`` aborts the update when any row violates it, so nothing is published.

A row passes only when the rule is TRUE: NULL counts as a violation. Every rule is judged
on the whole input independently of the others, so counts do not depend on rule order and
FAIL also sees rows that a DROP rule would remove.

All counts of a rule set come from one aggregation pass (partial aggregation on every
partition, then a single-row merge), so only ``len(rules) * 2`` numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("WARN", "DROP", "FAIL")


@dataclass(frozen=True)
class Rule:
    """A named expectation. ``condition`` is SQL text (as in a pipeline spec) or a Column."""

    name: str
    condition: str | Column
    action: str = "WARN"

    def __post_init__(self) -> None:
        action = self.action.upper()
        if action not in ACTIONS:
            raise ValueError(f"rule {self.name}: action must be one of {ACTIONS}, got {self.action!r}")
        object.__setattr__(self, "action", action)

    def holds(self) -> Column:
        """TRUE when the row passes; NULL is folded to FALSE."""
        cond = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(cond, F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a FAIL rule is violated; carries the failing rules and their counts."""

    def __init__(self, flow: str, failures: dict[str, int]):
        self.flow = flow
        self.failures = dict(failures)
        detail = ", ".join(f"{name}: {count} failed" for name, count in failures.items())
        super().__init__(f"{flow}: FAIL expectation violated ({detail}); nothing was published")


def _with_action(rules: Sequence[Rule], action: str) -> list[Rule]:
    return [r for r in rules if r.action == action]


def passes(rules: Sequence[Rule], action: str) -> Column:
    """TRUE for rows that satisfy every rule with this action, else FALSE."""
    holds = F.lit(True)
    for rule in _with_action(rules, action):
        holds = holds & rule.holds()
    return holds


def expectation_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``name, action, passed_records, failed_records``.

    One aggregation over ``df``; passed + failed equals the row count for every rule.
    """
    if not rules:
        raise ValueError("expectation_metrics needs at least one rule")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.holds()).alias(f"_failed_{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("name"),
                F.lit(r.action).alias("action"),
                (F.col("_rows") - F.col(f"_failed_{i}")).alias("passed_records"),
                F.col(f"_failed_{i}").alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return totals.select(F.inline(entries))


def metrics_by(df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str]) -> DataFrame:
    """Per group and rule: ``*group_cols, name, action, passed_records, failed_records``.

    Every group gets a row for every rule, zero counts included.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.holds()).alias(f"_failed_{i}") for i, r in enumerate(rules)]
    totals = df.groupBy(*group_cols).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("name"),
                F.lit(r.action).alias("action"),
                (F.col("_rows") - F.col(f"_failed_{i}")).alias("passed_records"),
                F.col(f"_failed_{i}").alias("failed_records"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return totals.select(*group_cols, F.inline(entries))


def fail_counts(metrics: DataFrame) -> dict[str, int]:
    """Violations of FAIL rules from an ``expectation_metrics`` frame (a few rows)."""
    rows = metrics.filter(F.col("action") == "FAIL").select("name", "failed_records").collect()
    return {r["name"]: int(r["failed_records"]) for r in rows if r["failed_records"]}


def raise_on_fail(metrics_rows: Sequence, flow: str) -> None:
    """Raise ``ExpectationFailed`` when collected metric rows show FAIL violations."""
    failures = {
        r["name"]: int(r["failed_records"])
        for r in metrics_rows
        if r["action"] == "FAIL" and r["failed_records"]
    }
    if failures:
        raise ExpectationFailed(flow, failures)


def keep_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every DROP rule; WARN and FAIL rules do not filter."""
    drop = _with_action(rules, "DROP")
    if not drop:
        return df
    cond = drop[0].holds()
    for r in drop[1:]:
        cond = cond & r.holds()
    return df.filter(cond)


def checked_rows(df: DataFrame, rules: Sequence[Rule], flow: str = "flow") -> DataFrame:
    """Lazy rule enforcement in one filter: raise on a FAIL violation, drop DROP violators.

    The condition is a single CASE expression, so it is never split into conjuncts and
    pushed into the scan: every input row reaches the FAIL check, including rows that a
    DROP rule removes.
    """
    fail = _with_action(rules, "FAIL")
    drop = _with_action(rules, "DROP")
    keep = F.lit(True)
    for r in drop:
        keep = keep & r.holds()
    if not fail:
        return df.filter(keep) if drop else df
    fail_ok = fail[0].holds()
    for r in fail[1:]:
        fail_ok = fail_ok & r.holds()
    names = ", ".join(r.name for r in fail)
    message = F.lit(f"{flow}: FAIL expectation violated ({names}); nothing was published")
    return df.filter(F.when(~fail_ok, F.raise_error(message)).otherwise(keep))


def apply_expectations(df: DataFrame, rules: Sequence[Rule], flow: str) -> tuple[DataFrame, list]:
    """Count every rule, raise on a FAIL violation, then drop DROP violators.

    Returns the kept rows (lazy) and the collected metric rows (one per rule). Counting
    runs first, so a failing batch publishes nothing.
    """
    metrics_rows = expectation_metrics(df, rules).collect()
    raise_on_fail(metrics_rows, flow)
    return keep_valid(df, rules), metrics_rows


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    flagged = F.array(*[F.when(~r.holds(), F.lit(r.name)) for r in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def violations(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """Quarantine view: every row failing any rule, with ``failed_rules`` and ``dropped``
    (TRUE when a DROP rule failed, so the row never reaches the checked table)."""
    any_failed = F.lit(False)
    for r in rules:
        any_failed = any_failed | ~r.holds()
    drop = _with_action(rules, "DROP")
    dropped = F.lit(False)
    for r in drop:
        dropped = dropped | ~r.holds()
    return df.filter(any_failed).select(
        *columns, failed_rule_names(rules).alias("failed_rules"), dropped.alias("dropped")
    )


# Declared model tests --------------------------------------------------------------------


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def test_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL ``column`` that matches no parent ``field`` (anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


@dataclass(frozen=True)
class ModelTest:
    """A declared data test on a gold model column."""

    kind: str  # unique | not_null | relationships
    model: str
    column: str
    parent_model: str | None = None
    parent_column: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"


def run_model_tests(models: dict[str, DataFrame], tests: Sequence[ModelTest]) -> DataFrame:
    """One row per test: ``test_name, model, column_name, failures, status``.

    ``failures`` counts duplicated values (unique), NULL rows (not_null) or orphan child
    rows (relationships). Each test is one distributed count; the results are unioned.
    """
    parts = []
    for t in tests:
        df = models[t.model]
        if t.kind == "unique":
            failing = test_unique(df, t.column)
        elif t.kind == "not_null":
            failing = test_not_null(df, t.column)
        elif t.kind == "relationships":
            failing = test_relationships(df, t.column, models[t.parent_model], t.parent_column)
        else:
            raise ValueError(f"unknown test kind {t.kind!r}")
        parts.append(
            failing.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(t.name).alias("test_name"),
                F.lit(t.model).alias("model"),
                F.lit(t.column).alias("column_name"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )
