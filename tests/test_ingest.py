"""Bronze ingestion from landed lines: drift, rescue, quarantine and restart."""

import json
import os
from datetime import datetime

import pytest

from tierline.plans import jobs
from tierline.session import LISTING_TASKS
from tierline.sources import landing
from tierline.streaming import incremental
from tierline.streaming.incremental import read_bronze

LINES = "file_path string, line_number int, landed_at timestamp, line string"
D1, D2 = datetime(2025, 3, 20), datetime(2025, 3, 21)


def _order_lines(spark):
    # made-up landed order files for the test
    rows = [
        ("f1.json", 1, D1, '{"order_id": "O1", "amount": 12.0, "updated_at": "2025-03-20T01:00:00"}'),
        ("f1.json", 2, D1, ""),
        ("f1.json", 3, D1, '{"order_id": "O2", "amount": "12.50", "note": "caf\\u00e9"}'),
        ("f1.json", 4, D1, '{"order_id": "O3", "amou'),
        ("f2.json", 1, D2, '{"order_id": "O4", "amount": null, "shipping": {"method": "air", "cost": 1.5}}'),
        ("f2.json", 2, D2, "[1, 2]"),
        ("f2.json", 3, D2, '{"order_id": "O5"} trailing'),
    ]
    return spark.createDataFrame(rows, LINES)


def test_json_quarantine_reasons(spark):
    got = {(r["file_path"], r["line_number"]): r["reason"]
           for r in landing.json_quarantine(_order_lines(spark)).collect()}
    assert got == {("f1.json", 2): "empty", ("f1.json", 4): "not_json", ("f2.json", 2): "not_json",
                   ("f2.json", 3): "not_json"}


def test_json_ingest_widens_and_restarts(spark, scratch):
    lines = _order_lines(spark)
    table, quarantine = f"{scratch}/raw_orders", f"{scratch}/quarantine"
    first = jobs.ingest_orders(lines.filter("file_path = 'f1.json'"), table, quarantine)
    assert first.batch == 1 and first.files == 1
    second = jobs.ingest_orders(lines, table, quarantine)
    assert second.batch == 2 and second.files == 1
    third = jobs.ingest_orders(lines, table, quarantine)
    assert third.batch is None
    df = read_bronze(spark, table)
    assert df.columns == ["order_id", "amount", "updated_at", "note", "shipping", "_file_path", "_ingestion_ts"]
    rows = {r["order_id"]: r for r in df.collect()}
    assert set(rows) == {"O1", "O2", "O4"}
    assert rows["O1"]["amount"] == "12.0" and rows["O1"]["shipping"] is None
    assert rows["O2"]["amount"] == "12.50" and rows["O2"]["note"] == "café"
    assert rows["O4"]["amount"] is None and rows["O4"]["shipping"] == '{"method":"air","cost":1.5}'
    assert spark.read.parquet(quarantine).count() == 4


def test_csv_by_header_name_with_rescue(spark, scratch):
    # made-up customer files for the test: reordered header, an extra column, a bad time
    rows = [
        ("c1.csv", 1, D1, "customer_id,first_name,last_name,email,updated_at"),
        ("c1.csv", 2, D1, 'C1,"Smith, Jr.",Doe,a@x.com,2025-03-20 01:02:03'),
        ("c1.csv", 3, D1, "C2,,Roe,b@x.com,not-a-time,surplus"),
        ("c2.csv", 1, D2, "customer_id,email,first_name,last_name,updated_at,loyalty_tier"),
        ("c2.csv", 2, D2, 'C3,c@x.com, Ann ,"Say ""Hi""",2025-03-21T00:00:00Z,gold'),
    ]
    lines = spark.createDataFrame(rows, LINES)
    table = f"{scratch}/raw_customers"
    jobs.ingest_customers(lines, table)
    assert jobs.ingest_customers(lines, table).batch is None
    got = {r["customer_id"]: r for r in read_bronze(spark, table).collect()}
    assert got["C1"]["first_name"] == "Smith, Jr." and got["C1"]["_rescued_data"] is None
    assert got["C1"]["updated_at"] == datetime(2025, 3, 20, 1, 2, 3)
    assert got["C2"]["first_name"] is None and got["C2"]["updated_at"] is None
    assert json.loads(got["C2"]["_rescued_data"]) == {"updated_at": "not-a-time", "_c5": "surplus"}
    assert got["C3"]["email"] == "c@x.com" and got["C3"]["first_name"] == " Ann "
    assert got["C3"]["last_name"] == 'Say "Hi"'
    assert json.loads(got["C3"]["_rescued_data"]) == {"loyalty_tier": "gold"}


def test_header_variants(spark):
    rows = [("a.csv", 1, D1, "x,y"), ("a.csv", 2, D1, "1,2"), ("b.csv", 1, D2, "x,y"), ("c.csv", 1, D2, "y,x,z"),
            ("c.csv", 2, D2, "1,2,3"), ("c.csv", 3, D2, "4,5,6")]
    got = {r["header"]: (r["column_count"], r["files"], r["data_lines"])
           for r in landing.header_variants(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {"x,y": (2, 2, 1), "y,x,z": (3, 1, 2)}


def test_read_landed_lines_numbers_lines(spark, scratch):
    import os

    os.makedirs(f"{scratch}/land")
    with open(f"{scratch}/land/a.json", "w") as fh:
        fh.write('{"a": 1}\n\n{"a": 2}\n')
    got = [(r["line_number"], r["line"]) for r in
           landing.read_landed_lines(spark, f"{scratch}/land").orderBy("line_number").collect()]
    assert got == [(1, '{"a": 1}'), (2, ""), (3, '{"a": 2}')]


def test_values_and_key_names_stay_as_written(spark, scratch):
    # Made-up lines with numbers that a double would change, and with names that Parquet or Spark can't tell apart.
    rows = [
        ("f1.json", 1, D1, '{"order_id": "O1", "amount": 12.50, "x,y": 12345678.90, "Channel": "A", "channel": "b", "batch": 1e3, "it": {"cost": 3.10, "note": "9.90"}}'),
        ("f1.json", 2, D1, '{"order_id": "O2"}}'),
        ("f1.json", 3, D1, '{"order_id": "O3"}{"b": 2}'),
    ]
    table, quarantine = f"{scratch}/raw_orders", f"{scratch}/quarantine"
    jobs.ingest_orders(spark.createDataFrame(rows, LINES), table, quarantine)
    found = read_bronze(spark, table)
    assert found.columns == ["order_id", "amount", "x,y", "Channel", "channel", "batch", "it", "_file_path", "_ingestion_ts"]
    assert [tuple(r)[:7] for r in found.collect()] == [("O1", "12.50", "12345678.90", "A", "b", "1e3", '{"cost":3.10,"note":"9.90"}')]
    assert read_bronze(spark, table, ["channel", "unknown"]).first().asDict() == {"channel": "b"}
    assert spark.read.parquet(quarantine).count() == 2


def test_repeated_unknown_columns_are_rescued(spark, scratch):
    rows = [("c1.csv", 1, D1, "customer_id,tier,tier,email,email"), ("c1.csv", 2, D1, "C1,gold,silver,a@x.com,b@x.com")]  # made up
    jobs.ingest_customers(spark.createDataFrame(rows, LINES), f"{scratch}/raw_customers")
    row = read_bronze(spark, f"{scratch}/raw_customers").first()
    assert row.email == "a@x.com" and json.loads(row._rescued_data) == {"tier": "gold", "_c2": "silver", "_c4": "b@x.com"}


def test_a_growing_folder_is_loaded_once(spark, scratch, monkeypatch):
    # Made-up order files; blocks of a few lines, so that one file is read by several tasks.
    import os

    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        folder, table, quarantine = f"{scratch}/land", f"{scratch}/raw", f"{scratch}/quarantine"
        os.makedirs(f"{folder}/sub")

        def land(name, n):
            with open(f"{folder}/{name}", "w") as file:
                file.writelines(f'{{"order_id": "{name}-{k}", "place": {k}}}\n' if k % 7 else "broken\n" for k in range(1, n + 1))

        def run(stop=False):
            def load(lines):
                assert {r.line_number == json.loads(r.line)["place"] for r in lines.filter("line <> 'broken'").collect()} == {True}
                if stop:
                    monkeypatch.setattr(incremental, "PROGRESS", "\0")  # a name that can't be written
                try:
                    jobs.ingest_orders(lines, table, quarantine)
                finally:
                    monkeypatch.undo()

            incremental.load_folder(spark, folder, f"{scratch}/checkpoint", load)

        land("a.json", 50)
        land("sub/b.json", 3)
        with pytest.raises(Exception):
            run(stop=True)
        run()
        land("c.json", 20)
        run()
        run()
        found = {r.file_path.rsplit("/", 1)[1]: tuple(r)[1:] for r in incremental.loaded_files(spark, table, quarantine).collect()}
        assert found == {"a.json": (1, 43, 7), "b.json": (1, 3, 0), "c.json": (2, 18, 2)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    for n in range(LISTING_TASKS + 50):
        os.makedirs(f"{scratch}/land/{n}")
        with open(f"{scratch}/land/{n}/a.json", "w") as f:
            f.write('{"order_id": "1"}\n')
    loaded = []
    spark.sparkContext.setJobGroup(scratch, "list the folders")
    try:
        incremental.load_folder(spark, f"{scratch}/land", f"{scratch}/checkpoint", lambda lines: loaded.append(lines.count()))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(stage).numTasks for job in status.getJobIdsForGroup(scratch) for stage in status.getJobInfo(job).stageIds]
    assert loaded == [LISTING_TASKS + 50] and 1 < max(tasks) <= LISTING_TASKS
