-- Award id from supplier, per-year sheet ordinal and lot.
WITH lines AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END)
                            ORDER BY sheet_file, sheet_row) - 1 AS BIGINT) AS ordinal,
    coalesce(kvknummer, officiele_benaming) AS supplier
  FROM notices)
SELECT sheet_file, sheet_row,
  CASE WHEN supplier IS NOT NULL THEN supplier || '-' || CAST(ordinal AS VARCHAR) || coalesce('-' || perceel_id, '') END AS award_id,
  perceel_id AS related_lot
FROM lines
