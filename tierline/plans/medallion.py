"""Bronze, silver and gold tables built from a list of table specs.

A spec names a table, its layer and the tables or feeds that it reads. The rest of it says
what the layer's one generic step does: how landed files are read (bronze), which rules and
which history apply (silver), or which query builds the table (gold). A further table takes
a further spec and no new code.

A run goes layer by layer, and within a layer by what the tables read of each other:

1. Bronze loads the files that it hasn't loaded yet, so a run after a stop loads none twice.
2. The rules of all silver tables are counted, once for each source that several share. A
   violated FAIL rule ends the run before any silver table is written. (A silver table that
   reads another one is judged when that has been written.)
3. Silver and gold tables are written anew from the tables before them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import cdc, marts
from tierline.operators.quality import ExpectationFailed, Rule, keep_valid
from tierline.plans.jobs import CUSTOMER_TEXT_COLUMNS, CUSTOMER_TIME_COLUMNS
from tierline.plans.pipeline import typed_raw_orders
from tierline.plans.specs import CUSTOMER_RULES, GOLD_CLUSTERING, LINEAGE_COLUMNS, ORDER_COLUMNS, ORDER_RULES
from tierline.session import new_run_folder
from tierline.sources.storage import write_table
from tierline.sources.tables import read_source
from tierline.streaming import incremental

LAYERS = ("bronze", "silver", "gold")
FORMATS = ("json", "csv")
HISTORIES = ("none", "type1", "type2")


@dataclass(frozen=True)
class TableSpec:
    """One table. ``reads`` names landing feeds, source tables or other specs' tables.

    * bronze: ``format`` of the landed lines. For CSV, ``text_columns`` and ``time_columns``
      are the fixed columns.
    * silver: ``rules`` judge every row of the source as ``prepare`` returns it, with only
      ``columns`` of the source if these are given. ``history`` keeps every row (``none``), the
      latest of each of the ``keys`` (``type1``) or all versions (``type2``).
    * gold: ``model`` is a SQL query that names its sources in braces, or a function of them.
    """

    name: str
    layer: str
    reads: tuple[str, ...]
    format: str = "json"
    text_columns: tuple[str, ...] = ()
    time_columns: tuple[str, ...] = ()
    columns: tuple[str, ...] | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    rules: tuple[Rule, ...] = ()
    history: str = "none"
    keys: tuple[str, ...] = ()
    sequence_by: str | None = None
    except_columns: tuple[str, ...] = ()
    model: str | Callable[..., DataFrame] | None = None
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for what, value, known in (("layer", self.layer, LAYERS), ("format", self.format, FORMATS), ("history", self.history, HISTORIES)):
            if value not in known:
                raise ValueError(f"table {self.name}: {what} must be one of {known}, got {value!r}")
        if self.history != "none" and not (self.keys and self.sequence_by):
            raise ValueError(f"table {self.name}: history {self.history} needs keys and sequence_by")
        if (self.layer == "gold") != (self.model is not None):
            raise ValueError(f"table {self.name}: a gold table needs a model, and no other table has one")
        if self.layer != "gold" and len(self.reads) != 1:
            raise ValueError(f"table {self.name}: a {self.layer} table reads one source")


def in_order(specs: Sequence[TableSpec], sources: Sequence[str]) -> list[TableSpec]:
    """Specs by layer, each after those that it reads. Unknown, repeated and circular names are errors."""
    by_name = {s.name: s for s in specs}
    if len(by_name) < len(specs) or by_name.keys() & set(sources):
        raise ValueError("every table and source needs a name of its own")
    for spec in specs:
        for name in spec.reads:
            if name not in by_name and name not in sources:
                raise ValueError(f"table {spec.name} reads {name}, which is neither a table nor a source")
            if name in by_name and LAYERS.index(by_name[name].layer) > LAYERS.index(spec.layer):
                raise ValueError(f"table {spec.name} reads {name}, which is in a later layer")
    order = TopologicalSorter({s.name: [n for n in s.reads if n in by_name] for s in specs}).static_order()
    return sorted((by_name[n] for n in order), key=lambda s: LAYERS.index(s.layer))


def _broken(rules: Sequence[Rule], action: str):
    """How many rows break at least one rule of an action."""
    holds = F.lit(True)
    for rule in rules:
        if rule.action == action:
            holds = holds & rule.holds()
    return F.count_if(~holds)


def count_rules(source: DataFrame, rules: Sequence[Rule], name: str) -> dict[str, int]:
    """``dropped`` and ``warned`` rows of a source, in one pass; raises if a FAIL rule is broken."""
    fail = [r for r in rules if r.action == "FAIL"]
    counts = source.agg(
        _broken(rules, "DROP").alias("dropped"), _broken(rules, "WARN").alias("warned"), *[F.count_if(~r.holds()).alias(f"_fail_{k}") for k, r in enumerate(fail)]
    ).first()
    failures = {r.name: counts[f"_fail_{k}"] for k, r in enumerate(fail) if counts[f"_fail_{k}"]}
    if failures:
        raise ExpectationFailed(name, failures)
    return {"dropped": counts["dropped"], "warned": counts["warned"]}


def build_tables(spark: SparkSession, specs: Sequence[TableSpec], sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build all tables under ``root`` and return a row for each: how many rows it has and which were faulty.

    ``sources`` has the landed lines of the bronze tables, and any other table that specs read.
    """
    order = in_order(specs, list(sources))
    path = {s.name: f"{root}/{s.layer}/{s.name}" for s in specs}
    layer = {s.name: s.layer for s in specs}
    counts: dict[str, dict[str, int]] = {}

    def read(name: str, columns: Sequence[str] | None = None) -> DataFrame:
        if name in sources:
            return sources[name] if columns is None else sources[name].select(*columns)
        if layer[name] == "bronze":
            return incremental.read_bronze(spark, path[name], columns)
        return spark.read.parquet(path[name]) if columns is None else spark.read.parquet(path[name]).select(*columns)

    def prepared(spec: TableSpec) -> DataFrame:
        source = read(spec.reads[0], spec.columns)
        return spec.prepare(source) if spec.prepare else source

    for spec in (s for s in order if s.layer == "bronze"):
        parser = incremental.json_parser if spec.format == "json" else incremental.csv_parser(spec.text_columns, spec.time_columns)
        quarantine = f"{path[spec.name]}_quarantine" if spec.format == "json" else None
        incremental.load_new_files(read(spec.reads[0]), path[spec.name], parser, {"layer": "bronze"}, quarantine=quarantine)

    def judge(spec: TableSpec, seen: dict) -> None:
        same = (spec.reads, spec.columns, spec.prepare, spec.rules)
        if same not in seen:
            seen[same] = count_rules(prepared(spec), spec.rules, spec.name)
        counts[spec.name] = seen[same]

    silver, seen = [s for s in order if s.layer == "silver"], {}
    early = [s for s in silver if layer.get(s.reads[0]) != "silver"]
    for spec in early:
        judge(spec, seen)
    for spec in silver:
        if spec not in early:  # its source has only just been written
            judge(spec, seen)
        kept = keep_valid(prepared(spec), spec.rules)
        if spec.history == "none":
            kept = kept.drop(*spec.except_columns)
        else:
            capture = cdc.scd2 if spec.history == "type2" else cdc.scd1
            kept = capture(kept, list(spec.keys), spec.sequence_by, spec.except_columns)
        write_table(kept, path[spec.name], cluster_by=spec.cluster_by, properties={"layer": "silver"})

    for spec in (s for s in order if s.layer == "gold"):
        inputs = {name: read(name) for name in spec.reads}
        table = spark.sql(spec.model, **inputs) if isinstance(spec.model, str) else spec.model(*inputs.values())
        write_table(table, path[spec.name], cluster_by=spec.cluster_by, properties={"layer": "gold"})

    rows = [(s.layer, s.name, read(s.name).count(), *(counts.get(s.name, {}).get(k, 0) for k in ("dropped", "warned"))) for s in order]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, dropped_records bigint, warned_records bigint")


_ORDERS = TableSpec(
    "clean_orders", "silver", ("raw_orders",), columns=(*ORDER_COLUMNS, *LINEAGE_COLUMNS), prepare=typed_raw_orders, rules=ORDER_RULES,
    history="type2", keys=("order_id",), sequence_by="updated_at", except_columns=LINEAGE_COLUMNS, cluster_by=("customer_id", "updated_at"),
)

#: The shop's tables.
SHOP_TABLES = (
    TableSpec("raw_orders", "bronze", ("order_landing",)),
    TableSpec("raw_customers", "bronze", ("customer_landing",), format="csv", text_columns=CUSTOMER_TEXT_COLUMNS, time_columns=CUSTOMER_TIME_COLUMNS),
    _ORDERS,
    TableSpec("checked_orders", "silver", ("raw_orders",), columns=_ORDERS.columns, prepare=typed_raw_orders, rules=ORDER_RULES),
    TableSpec("clean_customers", "silver", ("raw_customers",), rules=CUSTOMER_RULES, history="type1", keys=("customer_id",), sequence_by="updated_at", cluster_by=("customer_id",)),
    TableSpec("dim_customers", "gold", ("clean_customers",), model=marts.dim_customers, cluster_by=GOLD_CLUSTERING["dim_customers"]),
    TableSpec("dim_products", "gold", ("product_catalog",), model=marts.dim_products, cluster_by=GOLD_CLUSTERING["dim_products"]),
    TableSpec(
        "fct_orders", "gold", ("clean_orders", "dim_customers", "dim_products"), cluster_by=GOLD_CLUSTERING["fct_orders"],
        model=lambda orders, customers, products: marts.fct_orders(cdc.current_rows(orders), customers, products),
    ),
)


def medallion_from_specs(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's tables built from the landed files, with the size and the faulty rows of each."""
    sources = {name: read_source(spark, folder, name) for name in ("order_landing", "customer_landing", "product_catalog")}
    return build_tables(spark, SHOP_TABLES, sources, new_run_folder(spark, "medallion_from_specs"))
