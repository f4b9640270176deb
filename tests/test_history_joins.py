"""As-of joins and status durations against hand-written and brute-force rows."""

import random
from datetime import datetime, timedelta

import pytest

from tierline.operators import asof, audits, history

DAY = datetime(2025, 1, 1)


def _at(minutes):
    return None if minutes is None else DAY + timedelta(minutes=minutes)


@pytest.mark.parametrize("slice_rows", [1, 7, 1_000_000])
def test_as_of_join(spark, slice_rows):
    rng = random.Random(7)
    starts = {k: sorted(rng.sample(range(100), n)) for k, n in (("a", 20), ("b", 1), ("c", 4))}
    # The version before the last of "c" ends early: nothing is valid until the next one.
    versions = [(k, _at(s), _at(s + 1 if k == "c" and i == 2 else e), f"{k}{s}") for k, own in starts.items() for i, (s, e) in enumerate(zip(own, [*own[1:], None]))]
    events = [(n, rng.choice(["a", "a", "a", "b", "c", "unknown", None]), _at(rng.choice([None, *range(-5, 130)])), "old") for n in range(300)]
    events.append(events[0])
    found = asof.as_of_join(
        spark.createDataFrame(events, "n int, id string, at timestamp, name string"),
        spark.createDataFrame([*versions, (None, DAY, None, "nobody")], "id string, since timestamp, until timestamp, name string"),
        "id", "at", "since", "until", ["name", "since"], slice_rows,
    )
    valid = lambda k, t: next(((v[3], v[1]) for v in versions if t and v[0] == k and v[1] <= t and (v[2] is None or t < v[2])), (None, None))
    assert found.columns == ["n", "id", "at", "name", "since"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((n, k, t, *valid(k, t))) for n, k, t, _ in events)


def test_durations_after(spark):
    rows = [("a", 0, "SHIPPED"), ("a", 1, "pending "), ("a", 1, "shipped"), ("a", 3, " Shipped"), ("a", 2, "PENDING"), ("a", 9, "COMPLETED"),
            ("b", 0, None), ("b", 1, "COMPLETED"), ("c", 5, "PENDING"), ("c", 4, "SHIPPED")]
    versions = spark.createDataFrame([(k, _at(t), s) for k, t, s in rows], "order_id string, __start_at timestamp, order_status string")
    found = history.durations_after(versions, "PENDING", ("SHIPPED", "COMPLETED")).collect()
    assert sorted((r.order_id, r.pending_at, r.seconds_to_shipped, r.seconds_to_completed) for r in found) == [
        ("a", _at(1), 120, 480), ("b", None, None, None), ("c", _at(5), None, None)]


def test_spend_spikes(spark):
    day = lambda n: (DAY + timedelta(days=n)).date()
    rows = [(day(n), "s", c, q, p, "core") for n, c, q, p in [(0, "x", 30, 1), (30, "x", 2, 1), (30, "x", 1, 1), (31, "x", 5, 1), (31, "x", 9, None), (31, None, 4, 1), (35, None, -1, 2), (40, None, 1, 1)]]
    usage = spark.createDataFrame([(d, s, (c,), q, (p,), b) for d, s, c, q, p, b in [*rows, (day(31), "s", "x", 100, 1, "other")]],
                                  "usage_date date, sku_name string, usage_metadata struct<cluster_id: string>, usage_quantity int, pricing struct<default_list_price: int>, billing_origin_product string")
    found = audits.spend_spikes(usage, "core", day(60)).collect()
    assert sorted((r.usage_date, r.cluster_id or "", int(r.total_cost_usd), int(r.prior_cost_usd), r.spike_ratio) for r in found) == [
        (day(30), "x", 3, 30, 3.0), (day(31), "", 4, 0, None), (day(31), "x", 5, 3, 50.0), (day(35), "", -2, 4, -15.0), (day(40), "", 1, 2, 15.0)]
