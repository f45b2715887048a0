"""Right-closed bands with fixed labels.

A value v falls in band i when edge[i-1] < v <= edge[i]; values at or below
the first lower edge (0) and nulls get null, as no band holds them.
``ml.feature.Bucketizer`` is left-closed, so bands are plain ``when`` chains
that fuse into whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-value bands (rupees) and their report labels.
ORDER_VALUE_EDGES = (0, 200, 500, 1000)
ORDER_VALUE_LABELS = ("Budget (<₹200)", "Mid (₹200-500)",
                      "Premium (₹500-1k)", "High-Value (>₹1k)")

# Delivery-time bands (minutes) and their labels.
DELIVERY_SPEED_EDGES = (0, 10, 20, 30)
DELIVERY_SPEED_LABELS = ("Express (<10 min)", "Fast (10-20 min)",
                         "Standard (20-30 min)", "Slow (>30 min)")

# Distance bands (km) and their labels.
DISTANCE_EDGES = (0, 3, 7, 12)
DISTANCE_LABELS = ("Nearby (<3 km)", "Short (3-7 km)", "Medium (7-12 km)",
                   "Long (>12 km)")


def band_right_closed(col: Column, edges: Sequence[float],
                      labels: Sequence[str]) -> Column:
    """Label of the right-closed band holding ``col``.

    ``edges`` are the lower edge of the first band followed by the upper edge
    of every band but the last, which is open above; ``labels`` has one entry
    per band.
    """
    if len(labels) != len(edges):
        raise ValueError("need one label per band: len(labels) == len(edges)")
    expr = F.when(col.isNull() | (col <= F.lit(edges[0])), F.lit(None))
    for upper, label in zip(edges[1:], labels[:-1]):
        expr = expr.when(col <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(col: Column, labels: Sequence[str]) -> Column:
    """1-based position of a band label; len(labels)+1 for null or others."""
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = (F.when(col == label, i) if expr is None
                else expr.when(col == label, i))
    return expr.otherwise(len(labels) + 1)


def order_value_band(col: Column) -> Column:
    return band_right_closed(col, ORDER_VALUE_EDGES, ORDER_VALUE_LABELS)


def delivery_speed_band(col: Column) -> Column:
    return band_right_closed(col, DELIVERY_SPEED_EDGES, DELIVERY_SPEED_LABELS)


def distance_band(col: Column) -> Column:
    return band_right_closed(col, DISTANCE_EDGES, DISTANCE_LABELS)
