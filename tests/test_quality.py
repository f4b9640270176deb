import pytest

from tierline.operators.quality import (
    ExpectationFailed,
    ModelTest,
    Rule,
    apply_expectations,
    checked_rows,
    expectation_metrics,
    run_model_tests,
    violations,
)

RULES = (
    Rule("pk", "id IS NOT NULL", "FAIL"),
    Rule("positive", "amount > 0", "DROP"),
    Rule("country", r"country RLIKE '\\A[A-Z]{2}\\z'", "warn"),
)


def test_null_counts_as_violation_and_is_dropped(spark):
    df = spark.createDataFrame([(1, None, "US"), (2, 5.0, "us"), (3, -1.0, "DE"), (4, 2.0, "US\n")],
                               "id int, amount double, country string")
    m = {r["name"]: r for r in expectation_metrics(df, RULES).collect()}
    assert (m["positive"]["passed_records"], m["positive"]["failed_records"]) == (2, 2)
    assert (m["country"]["passed_records"], m["country"]["failed_records"]) == (2, 2)
    assert m["country"]["action"] == "WARN"
    for r in m.values():
        assert r["passed_records"] + r["failed_records"] == 4
    kept, _ = apply_expectations(df, RULES, "t")
    assert sorted(r["id"] for r in kept.collect()) == [2, 4]


def test_fail_sees_rows_that_drop_removes(spark):
    df = spark.createDataFrame([(None, -1.0, "US"), (2, 5.0, "US")], "id int, amount double, country string")
    with pytest.raises(ExpectationFailed) as err:
        apply_expectations(df, RULES, "orders")
    assert err.value.failures == {"pk": 1}
    with pytest.raises(Exception, match="FAIL expectation violated"):
        checked_rows(df, RULES, "orders").collect()


def test_violations_list_rules_in_order(spark):
    df = spark.createDataFrame([(None, -1.0, "us"), (2, 5.0, "US"), (3, None, "US")],
                               "id int, amount double, country string")
    rows = violations(df, RULES, ["id"]).orderBy("id").collect()
    assert [(r["id"], r["failed_rules"], r["dropped"]) for r in rows] == [
        (None, ["pk", "positive", "country"], True),
        (3, ["positive"], True),
    ]


def test_model_tests(spark):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    child = spark.createDataFrame([("1", "a"), ("2", "z"), ("3", None)], "id string, k string")
    tests = [ModelTest("unique", "parent", "k"), ModelTest("not_null", "parent", "k"),
             ModelTest("relationships", "child", "k", "parent", "k")]
    got = {r["test_name"]: (r["failures"], r["status"])
           for r in run_model_tests({"parent": parent, "child": child}, tests).collect()}
    assert got == {"unique_parent_k": (1, "fail"), "not_null_parent_k": (1, "fail"),
                   "relationships_child_k": (1, "fail")}
