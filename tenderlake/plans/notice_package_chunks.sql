-- Packages of at most 10000 releases per publication year, with their first line.
WITH lines AS (
  SELECT sheet_file, sheet_row,
    CAST(year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END) AS INTEGER) AS year
  FROM notices),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY sheet_file, sheet_row) - 1 AS ordinal FROM lines)
SELECT year, CAST(floor(ordinal / 10000) AS BIGINT) AS chunk, count(*) AS release_count,
  arg_min(sheet_file, ordinal) AS first_sheet_file, arg_min(sheet_row, ordinal) AS first_sheet_row,
  strftime(current_date, '%Y-%m-%dT00:00:00Z') AS published_date,
  'Ministry of Economic Affairs and Climate Policy' AS publisher,
  'urn:tenderlake:notice-packages' AS uri
FROM ordered GROUP BY year, floor(ordinal / 10000)
