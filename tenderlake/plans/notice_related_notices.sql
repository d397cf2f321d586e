-- One row per non-empty related publication id of every line.
WITH parts AS (
  SELECT sheet_file, sheet_row, list_filter(string_split(publicatie_ids, ';'), lambda x: x <> '') AS ids
  FROM notices WHERE publicatie_ids IS NOT NULL)
SELECT sheet_file, sheet_row, CAST(i - 1 AS INTEGER) AS position, ids[i] AS related_id
FROM parts, range(1, len(ids) + 1) AS r(i)
