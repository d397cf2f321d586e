-- Publication year and 0-based sheet position within the year.
WITH lines AS (
  SELECT sheet_file, sheet_row,
    CAST(year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END) AS INTEGER) AS year
  FROM notices)
SELECT sheet_file, sheet_row, year,
  CAST(row_number() OVER (PARTITION BY year ORDER BY sheet_file, sheet_row) - 1 AS BIGINT) AS ordinal
FROM lines
