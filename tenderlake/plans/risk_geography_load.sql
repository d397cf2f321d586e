-- The three-level geography: created root, departments, districts under their department.
WITH depts AS (SELECT DISTINCT dpto FROM geo_units WHERE layer = 'departments' AND dpto IS NOT NULL)
SELECT CAST(NULL AS BIGINT) AS feature_id, 'PY' AS code, 'Paraguay' AS name, 'STATE' AS geo_type,
  CAST(NULL AS VARCHAR) AS parent_code, CAST(NULL AS VARCHAR) AS parent_type, 0 AS depth
UNION ALL
SELECT feature_id, dpto, dpto_desc, 'DISTRICT', 'PY', 'STATE', 1 FROM geo_units WHERE layer = 'departments'
UNION ALL
SELECT g.feature_id, g.unique_id, g.dist_desc, 'SUB DISTRICT', d.dpto, CASE WHEN d.dpto IS NOT NULL THEN 'DISTRICT' END, 2
FROM geo_units g LEFT JOIN depts d ON g.dpto = d.dpto WHERE g.layer = 'districts'
