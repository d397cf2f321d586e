-- Release tag: tender, plus award when a supplier is named or identified.
SELECT sheet_file, sheet_row,
  CASE WHEN kvknummer IS NOT NULL OR officiele_benaming IS NOT NULL THEN ['tender', 'award'] ELSE ['tender'] END AS tag
FROM notices
