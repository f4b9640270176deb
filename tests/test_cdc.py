import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tierline.operators import cdc

T0 = datetime(2025, 1, 1)
SCHEMA = "k string, ts timestamp, v string, w string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scd2_late_change_splits_interval(spark):
    t1, t2, t3 = T0, T0 + timedelta(hours=1), T0 + timedelta(hours=2)
    first = spark.createDataFrame([("a", t1, "x", None), ("a", t3, "z", None)], SCHEMA)
    late = spark.createDataFrame([("a", t2, "y", None)], SCHEMA)
    hist = cdc.scd2(first.unionByName(late), ["k"], "ts")
    got = [(r["v"], r[cdc.START], r[cdc.END]) for r in hist.orderBy(cdc.START).collect()]
    assert got == [("x", t1, t2), ("y", t2, t3), ("z", t3, None)]


def test_scd1_older_late_change_never_wins(spark):
    df = spark.createDataFrame([("a", T0 + timedelta(hours=3), "new", None), ("a", T0 + timedelta(hours=2), "old", None)],
                               SCHEMA)
    assert [r["v"] for r in cdc.scd1(df, ["k"], "ts").collect()] == ["new"]


def test_ties_collapse_to_greatest_with_null_lowest(spark):
    rows = [("a", T0, "m", None), ("a", T0, "m", "q"), ("a", T0, None, "z"), ("a", T0, "m", "q")]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, SCHEMA)
        assert [(r["v"], r["w"]) for r in cdc.scd1(df, ["k"], "ts").collect()] == [("m", "q")]
        assert cdc.scd2(df, ["k"], "ts").count() == 1


def test_null_sequence_ignored_and_excluded_columns_dropped(spark):
    df = spark.createDataFrame([("a", None, "x", "1"), ("a", T0, "y", "2")], SCHEMA)
    out = cdc.scd2(df, ["k"], "ts", except_columns=["w"])
    assert out.columns == ["k", "ts", "v", cdc.START, cdc.END]
    assert [r["v"] for r in out.collect()] == ["y"]


changes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.sampled_from(["p", "q", None]),
              st.sampled_from(["x", None])),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(changes, st.randoms(use_true_random=False))
def test_any_order_or_replay_gives_same_table_and_laws_hold(spark, rows, rnd):
    data = [(k, T0 + timedelta(hours=h), v, w) for k, h, v, w in rows]
    shuffled = list(data)
    rnd.shuffle(shuffled)
    replayed = shuffled + shuffled[: len(shuffled) // 2]
    a = cdc.scd2(spark.createDataFrame(data, SCHEMA), ["k"], "ts")
    b = cdc.scd2(spark.createDataFrame(replayed, SCHEMA), ["k"], "ts")
    assert _rows(a) == _rows(b)
    # contiguous intervals with one open row per key
    by_key = {}
    for r in a.collect():
        by_key.setdefault(r["k"], []).append((r[cdc.START], r[cdc.END]))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < e1
    # SCD1 equals the open SCD2 rows
    s1 = cdc.scd1(spark.createDataFrame(replayed, SCHEMA), ["k"], "ts")
    assert _rows(s1) == _rows(cdc.current_rows(a))
