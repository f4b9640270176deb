"""The batch jobs equal their reference SQL (DuckDB) on the sf0.001 tables."""

import datetime
import decimal
import glob
import os

import duckdb
import pytest

from tierline.plans import jobs
from tierline.plans.reference_sql import ORACLE_SQL

UNFIXED = {"_dw_processed_ts"}


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{data_dir}/sf0.001/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    cols = [c for c in df.columns if c not in UNFIXED]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = duck.execute(ORACLE_SQL[name])
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)
    assert got == expected
