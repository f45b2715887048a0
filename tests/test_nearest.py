"""The grid nearest-place join against a brute-force scan of all places."""

from __future__ import annotations

import math
import random

from orderlens.functions.geo import EARTH_RADIUS_KM
from orderlens.operators.nearest import nearest_place


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    dp, dl = p2 - p1, math.radians(d - b)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_place_matches_brute_force(spark):
    rnd = random.Random(7)
    places = [(i, f"p{i}", f"s{i % 5}", rnd.uniform(8, 30), rnd.uniform(70, 90))
              for i in range(300)]
    # Duplicate coordinates with a larger id: ties go to the smaller id.
    places.append((1000, "twin", "s0", places[3][3], places[3][4]))
    points = [(j, rnd.uniform(5, 35), rnd.uniform(65, 95)) for j in range(200)]
    # Odd points: far from every place, on a place, on the antimeridian, null.
    points += [(900, -60.0, -120.0), (901, places[3][3], places[3][4]),
               (902, 0.0, 179.9), (903, None, 80.0)]
    pdf = spark.createDataFrame(points, "id int, lat double, lng double")
    gdf = spark.createDataFrame(
        places, "place_id long, place string, admin1 string, lat double, lng double")
    got = {r["id"]: r for r in nearest_place(pdf, gdf, ["id"]).collect()}
    assert 903 not in got and len(got) == len(points) - 1
    for pid, lat, lng in points:
        if lat is None:
            continue
        best = min((_haversine(lat, lng, p[3], p[4]), p[0]) for p in places)
        row = got[pid]
        assert row["place_id"] == best[1], pid
        assert abs(row["distance_km"] - best[0]) < 1e-6
