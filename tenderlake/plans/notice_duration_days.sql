-- Contract duration in days: N Maande... is N x 30, N Jaren is N x 365.
SELECT sheet_file, sheet_row,
  CASE WHEN contains(jaarlijks_of_maandelijkse_waarde, 'Maande') THEN
         CASE WHEN regexp_matches(split_part(jaarlijks_of_maandelijkse_waarde, ' Maande', 1), '^[0-9]+$')
              THEN CAST(split_part(jaarlijks_of_maandelijkse_waarde, ' Maande', 1) AS BIGINT) * 30 END
       WHEN contains(jaarlijks_of_maandelijkse_waarde, 'Jaren') THEN
         CASE WHEN regexp_matches(split_part(jaarlijks_of_maandelijkse_waarde, ' Jaren', 1), '^[0-9]+$')
              THEN CAST(split_part(jaarlijks_of_maandelijkse_waarde, ' Jaren', 1) AS BIGINT) * 365 END
  END AS duration_in_days
FROM notices
