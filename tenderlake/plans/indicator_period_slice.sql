-- Values of visible and whitelisted indicators for the period 2026_03.
WITH kept AS (SELECT indicator_slug AS slug FROM indicators WHERE visible_on_platform = 'y' OR indicator_slug IN ('topsis-score')),
long AS (UNPIVOT (SELECT * FROM indicator_values WHERE period = '2026_03') ON COLUMNS(* EXCLUDE (geo_code, period)) INTO NAME col VALUE value)
SELECT l.geo_code, k.slug, CAST(l.value AS DOUBLE) AS value
FROM long l JOIN kept k ON replace(k.slug, '-', '_') = l.col
WHERE l.value IS NOT NULL
