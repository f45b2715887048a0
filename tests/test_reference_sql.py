"""Queries against their reference SQL, run by DuckDB over the same raw
tables: the odd tables (nulls, repeated rows and keys) and the sample."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from orderlens.plans import executive

CASES = {
    "company_row_counts": (executive.company_row_counts_from,
                           executive.COMPANY_ROW_COUNTS_SQL),
    "market_share": (executive.market_share_from, executive.MARKET_SHARE_SQL),
    "payment_mix": (executive.payment_mix_from, executive.PAYMENT_MIX_SQL),
    "delivery_kpis": (executive.delivery_kpis_from,
                      executive.DELIVERY_KPIS_SQL),
}


def duck(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (int, float)) or hasattr(v, "as_tuple"):
        return float(v)
    return v


def _key(row: dict, cols) -> tuple:
    return tuple("\0null" if row[c] is None else str(row[c]) for c in cols)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    got = [r.asDict() for r in fn(spark, base).collect()]
    want = duck(base, sql)
    cols = list(want[0]) if want else []
    keys = [c for c in cols if isinstance(want[0][c], str) or c == "company"]
    assert len(got) == len(want)
    got_by = {_key(r, keys): r for r in got}
    assert len(got_by) == len(got)
    for w in want:
        g = got_by[_key(w, keys)]
        for c in cols:
            a, b = _norm(g[c]), _norm(w[c])
            if isinstance(b, float):
                assert a is not None and math.isclose(a, b, abs_tol=0.011), (c, g, w)
            else:
                assert a == b, (c, g, w)
