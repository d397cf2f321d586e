-- Every ring snapped to a 0.0001-degree grid with consecutive repeated points dropped.
WITH polygons AS (
  SELECT feature_id, p - 1 AS polygon, coordinates[p] AS rings FROM geo_units, range(1, len(coordinates) + 1) AS t(p)),
ring_rows AS (
  SELECT feature_id, polygon, r - 1 AS ring, rings[r] AS points FROM polygons, range(1, len(rings) + 1) AS t(r)),
snapped AS (
  SELECT feature_id, polygon, ring,
    list_transform(points, lambda pt: list_transform(pt, lambda v: round(v / 0.0001) * 0.0001)) AS pts
  FROM ring_rows)
SELECT feature_id, CAST(polygon AS INTEGER) AS polygon, CAST(ring AS INTEGER) AS ring,
  list_filter(pts, lambda pt, i: i = 1 OR pt <> pts[i - 1]) AS snapped
FROM snapped
