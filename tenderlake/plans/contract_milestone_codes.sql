-- Every code of each contract's milestone cell, with its title and description.
WITH cells AS (
  SELECT purchasing_document, item,
    CASE WHEN trim(coalesce(releases_to_dte, ''), E' \t\n\r') = '' THEN []
         ELSE regexp_split_to_array(trim(releases_to_dte, E' \t\n\r'), '\s+') END AS codes
  FROM contracts),
exploded AS (
  SELECT purchasing_document, item, CAST(i - 1 AS INTEGER) AS position, codes[i] AS code
  FROM cells, range(1, len(codes) + 1) AS r(i)
  UNION ALL
  SELECT purchasing_document, item, NULL, NULL FROM cells WHERE len(codes) = 0)
SELECT e.purchasing_document, e.item, e.position, e.code, m.title, m.description
FROM exploded e LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'milestone') m ON e.code = m.code
