"""Rescued fields that become columns, against a load that had the columns from the start."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tierline.plans import jobs
from tierline.sources.landing import landed_before
from tierline.sources.tables import read_source
from tierline.streaming.incremental import promote_fields, read_bronze

FIELDS = ("phone", "loyalty_tier")


def _rows(table):
    parsed = lambda r: {**r.asDict(), "_rescued_data": r._rescued_data and json.loads(r._rescued_data)}
    return sorted(str(parsed(r)) for r in table.drop("_ingestion_ts").collect())


def _both_ways(spark, first, lines, scratch):
    early, late = datetime(2025, 3, 1), datetime(2025, 4, 1)
    jobs.ingest_customers(first, f"{scratch}/grown", early)
    promote_fields(spark, f"{scratch}/grown", FIELDS, "updated_at", f"{scratch}/staging")
    promote_fields(spark, f"{scratch}/grown", FIELDS, "updated_at", f"{scratch}/again")
    jobs.ingest_customers(lines, f"{scratch}/grown", late, FIELDS)
    jobs.ingest_customers(lines, f"{scratch}/wide", late, FIELDS)
    grown, wide = (read_bronze(spark, f"{scratch}/{name}") for name in ("grown", "wide"))
    assert grown.columns == wide.columns
    assert _rows(grown) == _rows(wide)
    return grown


def test_promotion_of_landed_files(spark, data_dir, scratch):
    lines = read_source(spark, f"{data_dir}/sf0.01", "customer_landing")
    grown = _both_ways(spark, landed_before(lines, jobs.PROMOTION_AT), lines, scratch)
    assert grown.select("_ingestion_ts").distinct().count() == 2
    assert grown.filter(F.col("phone").isNotNull()).count() > 0


def test_promotion_of_odd_rows(spark, scratch):
    """Made-up lines: other rescued entries, a bad time, an empty field, a quote, a repeated and a differently cased name."""
    files = {
        "a.csv": ["customer_id,phone,color,updated_at", "1,+44 1,red,never", '2,,,2025-01-01 00:00:00', '3,"a ""b"", c",,2025-01-01 00:00:00'],
        "b.csv": ["customer_id,Phone,phone,phone", "4,x,y,z", "4,x,y,z"],
        "c.csv": ["loyalty_tier,customer_id", "gold,5"],
    }
    rows = [(name, n, datetime(2025, 1, 1), line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_number int, landed_at timestamp, line string")
    grown = _both_ways(spark, lines.filter("file_path <> 'c.csv'"), lines, scratch)
    found = sorted((r.customer_id, r.phone, r.loyalty_tier, r._rescued_data and json.loads(r._rescued_data)) for r in grown.collect() if r.customer_id != "4")
    assert found == [("1", "+44 1", None, {"color": "red", "updated_at": "never"}), ("2", None, None, None), ("3", 'a "b", c', None, None), ("5", None, "gold", None)]
