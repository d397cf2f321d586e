-- Size and date range of every publication year, unparsable dates in the null year.
WITH lines AS (
  SELECT id_publicatie,
    CAST(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END AS DATE) AS d
  FROM notices)
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS line_count, count(DISTINCT id_publicatie) AS notice_count,
  min(d) AS first_date, max(d) AS last_date
FROM lines GROUP BY year(d)
