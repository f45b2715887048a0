"""Nearest known place for every point, without pairing every point with
every place.

Places are indexed on a lat/lng grid. At grid level ``size`` a point looks at
the places in its own cell and the eight around it (places are copied into
the nine cells whose neighbourhood they fall in, so the probe is a plain
equi-join on the cell). The best candidate is final when it is no farther
than the *safe radius*: the smallest great-circle distance from the point to
anything outside the 3×3 block. Points not settled move to a coarser grid, and
the block of the last grid holds the whole globe. Each level is a join on cell plus a ``min(struct(...))``
aggregate that combines map-side, so a crowded cell never gathers its
candidates in one place. Ties in distance go to the smallest place id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.geo import EARTH_RADIUS_KM, haversine_km

# Grid cell sizes in degrees, finest first. Towns lie about half a degree apart.
DEFAULT_LEVELS = (0.5, 8.0)
GLOBE = 360.0


def _cell(col: Column, size: float) -> Column:
    return F.floor(col / F.lit(size)).cast("long")


def _safe_radius(lat: Column, lng: Column, size: float,
                 radius: float) -> Column:
    """Lower bound of the distance from (lat, lng) to any point outside the
    3×3 block of cells around it at grid ``size``."""
    i, j = _cell(lat, size), _cell(lng, size)
    dlat = F.least(lat - (i - 1) * size, (i + 2) * size - lat)
    dlng = F.least(lng - (j - 1) * size, (j + 2) * size - lng,
                   F.lit(180.0) - F.abs(lng))
    by_lat = F.radians(dlat) * radius
    by_lng = F.asin(F.least(
        F.lit(1.0),
        F.cos(F.radians(lat)) * F.sin(F.radians(F.least(dlng, F.lit(90.0))))
    )) * radius
    return F.greatest(F.lit(0.0), F.least(by_lat, by_lng))


def _best(points: DataFrame, places: DataFrame, keys: Sequence[str],
          payload: Sequence[str], size: float,
          radius: float, match: Column | None) -> DataFrame:
    """Best candidate per point among places in its 3×3 block and whether it is
    settled: no nearer place can lie outside the block. Points without a candidate
    stay unsettled."""
    pts = points.withColumn("__ci", _cell(F.col("__lat"), size)) \
                .withColumn("__cj", _cell(F.col("__lng"), size))
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    plc = (places
           .withColumn("__pi", F.explode(
               F.transform(near, lambda d: _cell(F.col("__plat"), size) + d)))
           .withColumn("__pj", F.explode(
               F.transform(near, lambda d: _cell(F.col("__plng"), size) + d))))
    safe = F.lit(math.inf) if size >= GLOBE else \
        _safe_radius(F.col("__lat"), F.col("__lng"), size, radius)
    near_by = (F.col("__ci") == F.col("__pi")) & (F.col("__cj") == F.col("__pj"))
    cand = pts.join(plc, near_by if match is None else near_by & match, "left").withColumn(
        "__dist", F.when(F.col("__plat").isNotNull(), haversine_km(
            F.col("__lat"), F.col("__lng"), F.col("__plat"), F.col("__plng"), radius)))
    best = cand.groupBy(*keys, "__lat", "__lng").agg(
        F.min(F.struct("__dist", *payload)).alias("__b"))
    return best.select(*keys, "__lat", "__lng",
                       *[F.col("__b")[c].alias(c) for c in payload],
                       F.col("__b.__dist").alias("distance_km"),
                       F.coalesce(F.col("__b.__dist") <= safe, F.lit(False))
                       .alias("__settled"))


def nearest_place(points: DataFrame, places: DataFrame, keys: Sequence[str],
                  lat: str = "lat", lng: str = "lng",
                  place_id: str = "place_id",
                  place_cols: Sequence[str] = ("place", "admin1"),
                  place_lat: str = "lat", place_lng: str = "lng",
                  levels: Sequence[float] | None = None,
                  radius: float = EARTH_RADIUS_KM,
                  match: Column | None = None) -> DataFrame:
    """For each point (unique on ``keys``) the nearest place by great-circle
    distance: ``keys``, ``place_id``, ``place_cols`` and ``distance_km``.

    Points with a null coordinate get no row; every other point gets exactly
    one, also when it lies far from all places. ``match`` is a condition on
    ``keys``, ``place_id`` and ``place_cols`` that a place has to meet; points
    without any such place get no row. Each level works on the unsettled rows of
    the level before, so no level is recomputed.
    """
    levels = DEFAULT_LEVELS if levels is None else levels
    pts = points.select(*keys, F.col(lat).alias("__lat"),
                        F.col(lng).alias("__lng")) \
        .where(F.col("__lat").isNotNull() & F.col("__lng").isNotNull())
    payload = [place_id, *place_cols]
    plc = places.select(*payload, F.col(place_lat).alias("__plat"),
                        F.col(place_lng).alias("__plng")) \
        .where(F.col("__plat").isNotNull() & F.col("__plng").isNotNull())
    settled = []
    remaining = pts
    for size in [*levels, GLOBE]:
        best = _best(remaining, plc, keys, payload, size, radius, match)
        settled.append(best.where(F.col("__settled")))
        remaining = best.where(~F.col("__settled")).select(*keys, "__lat",
                                                           "__lng")
    out = reduce(lambda a, b: a.unionByName(b), settled)
    return out.select(*keys, *payload, "distance_km")
