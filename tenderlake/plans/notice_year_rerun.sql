-- Lines of the latest publication year with their ordinal within the year.
WITH lines AS (
  SELECT sheet_file, sheet_row, id_publicatie,
    CAST(year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END) AS INTEGER) AS year
  FROM notices)
SELECT sheet_file, sheet_row, id_publicatie, year,
  CAST(row_number() OVER (ORDER BY sheet_file, sheet_row) - 1 AS BIGINT) AS ordinal
FROM lines WHERE year = (SELECT max(year) FROM lines)
