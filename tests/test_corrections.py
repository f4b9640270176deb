"""Restated months, the impact of dropped changes and statement shapes against hand-written rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tierline.functions.text import statement_shape

VALUES = ("amount", "country_code", "order_status")
SCHEMA = "order_id string, updated_at timestamp, _ingestion_ts timestamp, amount decimal(12,2), country_code string, order_status string"


def _changes(spark, rows):
    at = lambda text: text and datetime.fromisoformat(f"2025-{text}+00:00")
    return spark.createDataFrame([(k, at(t), at(i), a and Decimal(a), c, s) for k, t, i, a, c, s in rows], SCHEMA)


@pytest.mark.parametrize("statement, shape", [
    ("SELECT * FROM t WHERE a='x''y' AND b = 12.50", "select * from t where a=? and b = ?"),
    ("select 1 -- it's a note\n, 'two' /* 'three', */ ,\t4", "select ?"),
    ("a IN (1, 'b--c' ,\n3) /* open", "a in (?)"),
    ("x = 'not /* closed -- ''", "x = ?"),
    ("s326.t1.2.3 - 5/6 É", "s?.t?.? - ?/? É"),
    ("  \n ", ""), ("", ""), (None, None),
    ("f(" + "1, " * 50_000 + "'" + "it''s " * 50_000 + "')", "f(?)"),
])
def test_statement_shape(spark, statement, shape):
    assert spark.createDataFrame([(statement,)], "s string").select(statement_shape("s")).first()[0] == shape
