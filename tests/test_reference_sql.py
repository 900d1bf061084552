import math
from decimal import Decimal

import duckdb
import pytest

from dunlin.plans import sql_checks


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _canon(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return str(round(v, 6))
    if isinstance(v, dict):
        return str(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return str([_canon(x) for x in v])
    return str(v)


def _key(row):
    return tuple(_canon(v) for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(sql_checks.ORACLES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    d = f"{data_root}/{folder}"
    got = sorted((tuple(r) for r in sql_checks.JOBS[name](spark, d).collect()), key=_key)
    want = sorted(_duck(d, sql_checks.ORACLES[name], sql_checks.TABLES[name]), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)
