"""Shape operators over geometry tables: one row per ring, so the work spreads by ring.

Coordinates are stored as ``array<array<array<array<double>>>>``: polygons, rings, points of
(longitude, latitude). :func:`rings` explodes them into one row per (feature, polygon, ring);
large features therefore never sit in one task as a whole.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The executors' Python workers run this module's functions; they are shipped by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rings(df: DataFrame, key: str = "feature_id", coordinates: str = "coordinates") -> DataFrame:
    """One row per ring: ``key``, ``polygon``, ``ring`` (0-based, stored order) and ``points``."""
    polygons = df.select(key, F.posexplode(coordinates).alias("polygon", "_rings"))
    return polygons.select(key, "polygon", F.posexplode("_rings").alias("ring", "points"))


def douglas_peucker(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Indices of the points kept by recursive farthest-point simplification.

    Distances are measured to the segment between the kept end points (not the infinite line),
    so a closed ring, whose end points coincide, is handled, and every dropped point lies within
    ``tolerance`` of the simplified polyline. The first and last points are always kept."""
    n = len(points)
    if n <= 2:
        return np.arange(n)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        start, end = stack.pop()
        if end - start < 2:
            continue
        a, b = points[start], points[end]
        inner = points[start + 1:end]
        ab = b - a
        denom = float(ab @ ab)
        if denom == 0.0:
            dist = np.hypot(inner[:, 0] - a[0], inner[:, 1] - a[1])
        else:
            t = np.clip(((inner - a) @ ab) / denom, 0.0, 1.0)
            proj = a + t[:, None] * ab
            dist = np.hypot(inner[:, 0] - proj[:, 0], inner[:, 1] - proj[:, 1])
        i = int(np.argmax(dist))
        if dist[i] > tolerance:
            split = start + 1 + i
            keep[split] = True
            stack.append((start, split))
            stack.append((split, end))
    return np.flatnonzero(keep)


def simplify_ring(points, tolerance: float) -> list:
    arr = np.asarray([np.asarray(p, dtype=float) for p in points], dtype=float).reshape(-1, 2)
    idx = douglas_peucker(arr, tolerance)
    return [[float(x), float(y)] for x, y in arr[idx]]


def simplify_column(points: Column, tolerance: float) -> Column:
    """Douglas-Peucker simplification of a ring column, in Arrow batches."""

    @pandas_udf("array<array<double>>")
    def _simplify(series: pd.Series) -> pd.Series:
        return series.map(lambda ring: None if ring is None else simplify_ring(ring, tolerance))

    return _simplify(points)


def snap_to_grid(points: Column, size: float) -> Column:
    """Round every coordinate to the nearest multiple of ``size`` and drop each point equal to
    the one before it. Stays a native expression (no Python); each point meets only the one
    before it, so the cost is linear in the points."""
    snapped = F.transform(points, lambda p: F.transform(p, lambda v: F.rint(v / F.lit(size)) * F.lit(size)))
    # The ring, and the ring shifted by one point, side by side.
    shifted = F.concat(F.array(F.lit(None).cast("array<double>")), snapped)
    pairs = F.arrays_zip(snapped.alias("point"), shifted.alias("before"))
    moved = F.filter(pairs, lambda pair: pair["point"].isNotNull() & ~pair["point"].eqNullSafe(pair["before"]))
    return F.transform(moved, lambda pair: pair["point"])
