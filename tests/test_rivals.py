"""Competing stores and ranks against plain loops over all pairs."""

from __future__ import annotations

import math
import random

from orderlens.functions.geo import EARTH_RADIUS_KM
from orderlens.operators.ranks import rows_below
from orderlens.plans.rivals import store_rivals


def distance(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x[2:]) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def test_rivals_equal_a_comparison_of_all_stores(spark, scratch):
    rnd = random.Random(3)
    stores = [(rnd.choice("AB"), i, 36.9 + rnd.gauss(0, 0.03), 77 + rnd.gauss(0, 0.03))
              for i in range(150)]
    # Two stores at one point, a far one, and a company with a single store.
    stores += [("B", 500, *stores[0][2:]), ("A", 500, *stores[0][2:]), ("A", 501, 8.0, 95.0),
               ("C", 1, 20.0, 70.0)]
    spark.createDataFrame(stores, "company string, store_id long, lat double, lng double") \
        .write.parquet(f"{scratch}/stores")
    got = {(r.company, r.store_id): r for r in
           store_rivals(spark.read.parquet(f"{scratch}/stores")).collect()}
    assert len(got) == len(stores)
    for store in stores:
        row = got[store[:2]]
        rivals = [(distance(store, x), *x[:2]) for x in stores if x[0] != store[0]]
        own = [distance(store, x) for x in stores if x[0] == store[0] and x[1] != store[1]]
        assert row.rivals_in_reach == sum(x[0] <= 3 for x in rivals)
        assert row.own_in_reach == sum(x <= 3 for x in own)
        assert (row.nearest_rival_company, row.nearest_rival_id) == min(rivals)[1:]
        assert math.isclose(row.nearest_rival_km, min(rivals)[0], abs_tol=1e-6)
        if own:
            assert math.isclose(row.nearest_own_km, min(own), abs_tol=1e-6)
        else:
            assert row.nearest_own_km is None


def test_no_stores(spark):
    none = spark.createDataFrame([], "company string, store_id long, lat double, lng double")
    assert store_rivals(none).count() == 0


def test_rows_below(spark):
    rnd = random.Random(4)
    values = [rnd.randint(0, 300) for _ in range(2000)] + [7] * 1000 + [None]
    table = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.below for r in rows_below(table, "v", 8).collect()}
    known = [v for v in values if v is not None]
    assert got == {v: sum(x < v for x in known) for v in set(known)}
    assert rows_below(table.limit(0), "v").count() == 0
