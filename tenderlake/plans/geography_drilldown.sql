-- Districts of the first department with their kept indicator values for 2026_03.
WITH region AS (SELECT min(dpto) AS dpto FROM geo_units WHERE layer = 'departments'),
districts AS (SELECT g.unique_id AS geo_code, g.dist_desc AS name FROM geo_units g, region r
              WHERE g.layer = 'districts' AND g.dpto = r.dpto),
kept AS (SELECT indicator_slug AS slug FROM indicators WHERE visible_on_platform = 'y' OR indicator_slug IN ('topsis-score')),
long AS (UNPIVOT (SELECT * FROM indicator_values WHERE period = '2026_03') ON COLUMNS(* EXCLUDE (geo_code, period)) INTO NAME col VALUE value)
SELECT l.geo_code, d.name, k.slug, CAST(l.value AS DOUBLE) AS value
FROM long l JOIN kept k ON replace(k.slug, '-', '_') = l.col JOIN districts d ON d.geo_code = l.geo_code
WHERE l.value IS NOT NULL
