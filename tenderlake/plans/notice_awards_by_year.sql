-- Awards of the latest publication year: supplier, lot and award date of every awarded line.
WITH lines AS (
  SELECT *,
    year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END) AS yr,
    coalesce(kvknummer, officiele_benaming) AS supplier
  FROM notices),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY yr ORDER BY sheet_file, sheet_row) - 1 AS BIGINT) AS ordinal
  FROM lines WHERE yr = (SELECT max(yr) FROM lines))
SELECT sheet_file, sheet_row,
  'ocds-1l04xe-' || coalesce(platform_kenmerk, aanbesteding_id) AS ocid,
  supplier || '-' || CAST(ordinal AS VARCHAR) || coalesce('-' || perceel_id, '') AS award_id,
  supplier AS supplier_id, officiele_benaming AS supplier_name, perceel_id AS lot_id,
  strftime(CASE WHEN regexp_matches(datum_gunning, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(datum_gunning, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS award_date
FROM ordered WHERE supplier IS NOT NULL
