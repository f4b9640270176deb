from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tierline.functions import (
    mask_email,
    mask_phone,
    money,
    parse_utc_timestamp,
    rate_of,
    register_mask_functions,
    safe_percent,
    seconds_between,
    upper_trimmed,
    utc_date,
)


def test_money_rounds_half_away_from_shortest_text(spark):
    df = spark.createDataFrame([(19.99, 1.005, 2.675, -0.005)], "a double, b double, c double, d double")
    amount = F.col("a").cast("decimal(12,2)")
    r = df.select(
        rate_of(amount, "0.08").alias("tax"),
        rate_of(amount, "0.92").alias("net"),
        money("b").alias("b"),
        money("c").alias("c"),
        money("d").alias("d"),
    ).first()
    assert r["tax"] == Decimal("1.60")
    assert r["net"] == Decimal("18.39")
    assert (r["b"], r["c"], r["d"]) == (Decimal("1.01"), Decimal("2.68"), Decimal("-0.01"))


def test_safe_percent_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(0, 0), (1, 3), (None, 2), (5, 0)], "failed long, passed long")
    got = [r[0] for r in df.select(safe_percent("failed", "passed")).collect()]
    assert got == [None, 25.0, None, 100.0]


def test_masks(spark):
    # made-up contact data for the test
    df = spark.createDataFrame([("a@b.com", "555-010-1234"), (None, "12"), ("x", None)], "email string, phone string")
    rows = df.select(mask_email("email", "salt-x").alias("e"), mask_phone("phone").alias("p")).collect()
    import hashlib

    assert rows[0]["e"] == hashlib.sha256("a@b.comsalt-x".encode()).hexdigest()
    assert rows[0]["p"] == "XXX-XXX-1234"
    assert rows[1]["e"] is None and rows[1]["p"] == "XXX-XXX-12"
    assert rows[2]["p"] is None
    clear = df.select(mask_email("email", "salt-x", True).alias("e"), mask_phone("phone", True).alias("p")).collect()
    assert clear[0]["e"] == "a@b.com" and clear[0]["p"] == "555-010-1234"


def test_sql_mask_functions_follow_groups(spark):
    spark.createDataFrame([("a@b.com", "5551234")], "email string, phone string").createOrReplaceTempView("contacts_t")
    register_mask_functions(spark, "s", ["payroll_admins"])
    assert spark.sql("SELECT mask_email(email), mask_phone(phone) FROM contacts_t").first() == ("a@b.com", "5551234")
    register_mask_functions(spark, "s", ["bi_analysts"])
    r = spark.sql("SELECT mask_email(email), mask_phone(phone) FROM contacts_t").first()
    assert r[1] == "XXX-XXX-1234" and len(r[0]) == 64


def test_upper_trimmed_spaces_only_and_full_mapping(spark):
    df = spark.createDataFrame([(" straße ",), ("\tab ",), (None,)], "s string")
    assert [r[0] for r in df.select(upper_trimmed("s")).collect()] == ["STRASSE", "\tAB", None]


def test_parse_utc_timestamp_formats(spark):
    texts = ["2025-03-26T16:09:11.993753", "2025-03-26 16:09:11", "2025-03-26T16:09:11Z",
             "not-a-time", "2025-02-30 00:00:00", "2025-03-26", "2025-03-26T16:09:11.1234567", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_utc_timestamp("t")).collect()]
    assert got[0] == datetime(2025, 3, 26, 16, 9, 11, 993753)
    assert got[1] == datetime(2025, 3, 26, 16, 9, 11)
    assert got[2] == datetime(2025, 3, 26, 16, 9, 11)
    assert got[3:] == [None] * 5


def test_utc_date_and_seconds(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 23, 59, 59), datetime(2025, 1, 1, 0, 0, 0, 500000))],
                               "a timestamp, b timestamp")
    r = df.select(utc_date("a").alias("d"), seconds_between("a", "b").alias("s"),
                  seconds_between("b", "a").alias("neg")).first()
    assert str(r["d"]) == "2025-01-01"
    assert r["s"] == 86398 and r["neg"] == -86399
