"""Tables from specs: order, checks, a further table without code, restarts and violations."""

from dataclasses import replace
from datetime import datetime

import pytest

from tierline.operators.quality import ExpectationFailed, Rule
from tierline.plans import medallion
from tierline.plans.medallion import SHOP_TABLES, TableSpec, build_tables, in_order
from tierline.sources.storage import path_exists
from tierline.sources.tables import read_source

SOURCES = ("order_landing", "customer_landing", "product_catalog")


def _rows(report):
    return {r.table_name: tuple(r)[2:] for r in report.collect()}


def _landed(spark):
    """Made-up landed files: an order with two changes, one redelivered, one free, one from an odd country."""
    at = datetime(2025, 3, 1)
    order = lambda k, amount, country, minute: f'{{"order_id": "{k}", "customer_id": "C1", "product_id": "P1", "amount": {amount}, "country_code": "{country}", "updated_at": "2025-03-01T00:{minute}:00"}}'
    orders = [order("O1", 5, "DE", "01"), order("O1", 6, "DE", "02"), order("O1", 6, "DE", "02"), order("O2", 0, "fr", "03"), order("O3", 1, "fr", "xx")]
    lines = "file_path string, line_number int, landed_at timestamp, line string"
    customers = ["customer_id,first_name,last_name,email,updated_at", "C1,Ann,Lee,a@x.com,2025-03-01 00:00:00", "C2,Bo,Ek,none,2025-03-01 00:00:00"]
    frame = lambda name, rows: spark.createDataFrame([(name, k, at, x) for k, x in enumerate(rows, 1)], lines)
    catalog = spark.createDataFrame([("P1", "Thing", None, 9.5, 1, at)], "product_id string, product_name string, category string, list_price double, supplier_id bigint, updated_at timestamp")
    return dict(zip(SOURCES, (frame("o.json", orders), frame("c.csv", customers), catalog)))


EXPECTED = {"raw_orders": (5, 0, 0), "raw_customers": (2, 0, 0), "clean_orders": (2, 1, 2), "checked_orders": (4, 1, 2), "clean_customers": (1, 1, 0),
            "dim_customers": (1, 0, 0), "dim_products": (1, 0, 0), "fct_orders": (1, 0, 0)}


def test_tables_of_the_shop(spark, scratch):
    landed = _landed(spark)
    assert _rows(build_tables(spark, SHOP_TABLES, landed, f"{scratch}/a")) == EXPECTED
    assert _rows(build_tables(spark, SHOP_TABLES, landed, f"{scratch}/a")) == EXPECTED  # no new files
    # One spec less and one more, with SQL for its model, leave the other tables as they are.
    spend = TableSpec("customer_spend", "gold", ("fct_orders",), model="SELECT customer_id, sum(gross_amount) AS spent FROM {fct_orders} GROUP BY customer_id")
    others = (spend, *(s for s in SHOP_TABLES if s.name != "checked_orders"))
    found = _rows(build_tables(spark, others, landed, f"{scratch}/b"))
    assert found.pop("customer_spend") == (1, 0, 0) and found == {k: v for k, v in EXPECTED.items() if k != "checked_orders"}
    assert tuple(spark.read.parquet(f"{scratch}/b/gold/customer_spend").first()) == ("C1", 6)


def test_a_violation_stops_before_silver_and_a_later_run_resumes(spark, scratch):
    landed = _landed(spark)
    strict = tuple(replace(s, rules=(*s.rules, Rule("has_note", "email IS NULL", "FAIL"))) if s.name == "clean_customers" else s for s in SHOP_TABLES)
    with pytest.raises(ExpectationFailed, match="has_note: 2 failed"):
        build_tables(spark, strict, landed, f"{scratch}/lake")
    assert path_exists(spark, f"{scratch}/lake/bronze/raw_orders") and not path_exists(spark, f"{scratch}/lake/silver")
    assert _rows(build_tables(spark, SHOP_TABLES, landed, f"{scratch}/lake")) == EXPECTED


def test_faulty_specs():
    for change in ({"layer": "platinum"}, {"history": "type3"}, {"format": "xml"}, {"keys": ()}, {"reads": ("a", "b")}, {"model": "SELECT 1"}):
        with pytest.raises(ValueError, match="clean_orders"):
            replace(SHOP_TABLES[2], **change)
    with pytest.raises(ValueError, match="action"):
        Rule("r", "TRUE", "IGNORE")
    one = lambda name, *reads: TableSpec(name, "gold", reads, model="")
    assert [s.name for s in in_order([one("c", "b"), one("b", "a"), TableSpec("a", "silver", ("s",))], ["s"])] == ["a", "b", "c"]
    for specs in ([one("a", "unknown")], [one("a", "b"), one("b", "a")], [one("a", "s"), one("a", "s")], [one("a", "s"), TableSpec("b", "silver", ("a",))]):
        with pytest.raises(ValueError):
            in_order(specs, ["s"])


def test_same_tables_as_the_nightly_run(spark, data_dir):
    from tierline.plans import jobs

    folder = f"{data_dir}/sf0.001"
    found = _rows(medallion.medallion_from_specs(spark, folder))
    assert found["fct_orders"][0] == jobs.nightly_medallion_run(spark, folder).count()
    assert found["dim_products"][0] == read_source(spark, folder, "product_catalog").count()
