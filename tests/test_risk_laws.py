"""Risk jobs: shape laws, the geography tree and the indicator tree."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tenderlake.operators.geometry import douglas_peucker, snap_to_grid
from tenderlake.plans import risk
from tenderlake.sources.tables import read_table


def _segment_distance(p, a, b):
    ab = b - a
    denom = float(ab @ ab)
    if denom == 0:
        return float(np.hypot(*(p - a)))
    t = min(1.0, max(0.0, float((p - a) @ ab) / denom))
    return float(np.hypot(*(p - (a + t * ab))))


def test_simplified_rings_keep_the_laws(spark, sf001):
    rings = risk.geometry_simplify(spark, sf001).collect()
    originals = {}
    for r in read_table(spark, sf001, "geo_units").select("feature_id", "coordinates").collect():
        for pi, polygon in enumerate(r.coordinates):
            for ri, ring in enumerate(polygon):
                originals[(r.feature_id, pi, ri)] = ring
    assert len(rings) == len(originals)
    for r in rings:
        points = originals[(r.feature_id, r.polygon, r.ring)]
        simplified = [list(p) for p in r.simplified]
        assert r.n_points == len(points)
        assert len(simplified) <= len(points)
        assert simplified[0] == list(points[0]) and simplified[-1] == list(points[-1])
        it = iter([list(p) for p in points])
        assert all(any(q == p for q in it) for p in simplified)
        arr = np.asarray(simplified)
        for p in np.asarray(points):
            d = min(_segment_distance(p, arr[i], arr[i + 1]) for i in range(len(arr) - 1)) if len(arr) > 1 else 0
            assert d <= 0.003 + 1e-12


def test_douglas_peucker_on_a_square_with_noise():
    square = np.array([[0, 0], [0.5, 0.0001], [1, 0], [1, 1], [0, 1], [0, 0]], dtype=float)
    kept = douglas_peucker(square, 0.003)
    assert list(kept) == [0, 2, 3, 4, 5]


def test_snapped_rings_stay_closed_without_repeats(spark, sf001):
    for r in risk.geometry_snap_grid(spark, sf001).collect():
        pts = [tuple(p) for p in r.snapped]
        assert pts[0] == pts[-1]
        assert all(a != b for a, b in zip(pts, pts[1:]))
        assert all(math.isclose(v / 0.0001, round(v / 0.0001), abs_tol=1e-6) for p in pts for v in p)


def test_geography_tree_has_no_orphans_beyond_unknown_departments(spark, sf001, tmp_path):
    tree = risk.risk_geography_load(spark, sf001, out_dir=str(tmp_path))
    rows = tree.collect()
    codes = {(r.geo_type, r.code) for r in rows}
    assert sum(1 for r in rows if r.geo_type == "STATE") == 1
    for r in rows:
        if r.parent_code is not None:
            assert (r.parent_type, r.parent_code) in codes
    geo = read_table(spark, sf001, "geo_units")
    assert len(rows) == geo.count() + 1
    orphans = spark.read.parquet(str(tmp_path / "orphans")).count()
    assert orphans == sum(1 for r in rows if r.geo_type == "SUB DISTRICT" and r.parent_code is None)


def test_indicator_tree_paths_follow_parents(spark, sf001):
    rows = {r.slug: r for r in risk.indicator_tree(spark, sf001).collect()}
    for r in rows.values():
        if r.parent_slug is None:
            assert r.depth == 0 and r.path == r.slug
        else:
            parent = rows[r.parent_slug]
            assert r.depth == parent.depth + 1 and r.path == parent.path + "/" + r.slug
    assert "topsis-score" in rows


def test_values_long_drops_hidden_and_null(spark, sf001, tmp_path):
    out = risk.indicator_values_long(spark, sf001, out_dir=str(tmp_path))
    kept = set(risk.kept_slugs(read_table(spark, sf001, "indicators")))
    slugs = {r.slug for r in out.select("slug").distinct().collect()}
    assert slugs <= kept
    assert out.where(F.col("value").isNull()).isEmpty()
    assert {p.name for p in tmp_path.iterdir() if p.name.startswith("period=")}


def test_values_csv_reads_back_the_table(spark, sf001, tmp_path):
    from tenderlake.operators.compare import same_rows

    values = read_table(spark, sf001, "indicator_values")
    # Columns written in another order than the table's, to show binding by header name.
    shuffled = values.select("period", *reversed(values.columns[2:]), "geo_code")
    shuffled.coalesce(1).write.option("header", "true").csv(str(tmp_path / "values"))
    slugs = [c.replace("_", "-") for c in values.columns[2:]]
    back = risk.read_values_csv(spark, str(tmp_path / "values"), slugs)
    assert same_rows(values, back.select(*values.columns))


def test_snapping_drops_only_points_equal_to_the_one_before(spark):
    ring = [[0.0, 0.0], [0.4, 0.1], [2.2, 0.0], [0.1, 0.0], [0.0, 0.0]]
    rows = spark.createDataFrame([(ring,), ([],), (None,)], "points array<array<double>>")
    got = [r.snapped for r in rows.select(snap_to_grid(F.col("points"), 1.0).alias("snapped")).collect()]
    assert got == [[[0.0, 0.0], [2.0, 0.0], [0.0, 0.0]], [], None]


def test_indicator_paths_and_cycles(spark):
    rows = [("a", "A", None), ("b", "B", "A"), ("c", "C", "B"), ("d", "D", "C"), ("e", "E", "D"), ("x", "X", "Y"), ("y", "Y", "X"), ("z", "Z", "X"), ("o", "O", "?")]
    catalogue = spark.createDataFrame([(*r, "y") for r in rows], "indicator_slug string, indicator_title string, parent string, visible_on_platform string")
    got = {r.slug: (r.depth, r.path) for r in risk.indicator_hierarchy(catalogue).collect()}
    assert got == {"a": (0, "a"), "b": (1, "a/b"), "c": (2, "a/b/c"), "d": (3, "a/b/c/d"), "e": (4, "a/b/c/d/e"),
                   "x": (None, None), "y": (None, None), "z": (None, None), "o": (0, "o")}


def test_risk_jobs_take_tables_without_rows(spark, sf0001, tmp_path):
    for name in ("geo_units", "indicators", "indicator_values"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert risk.indicator_values_long(spark, str(tmp_path)).count() == 0
    assert {r.table_name: r.row_count for r in risk.risk_tables_load(spark, str(tmp_path)).collect()} == {"geography": 1}
