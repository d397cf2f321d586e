-- Subcontracting share for percentages, amount otherwise; the currency is kept as stored.
SELECT sheet_file, sheet_row,
  CASE WHEN contains(waarde_uitbesteding, '%') AND regexp_matches(split_part(waarde_uitbesteding, '%', 1), '^[+-]?[0-9]+(\.[0-9]+)?$')
       THEN CAST(split_part(waarde_uitbesteding, '%', 1) AS DOUBLE) / 100 END AS min_percentage,
  CASE WHEN contains(waarde_uitbesteding, '%') AND regexp_matches(split_part(waarde_uitbesteding, '%', 1), '^[+-]?[0-9]+(\.[0-9]+)?$')
       THEN CAST(split_part(waarde_uitbesteding, '%', 1) AS DOUBLE) / 100 END AS max_percentage,
  CASE WHEN NOT contains(waarde_uitbesteding, '%') AND regexp_matches(waarde_uitbesteding, '^[+-]?[0-9]+(\.[0-9]+)?$')
       THEN CAST(waarde_uitbesteding AS DECIMAL(18, 3)) END AS amount,
  waarde_uitbesteding_valuta AS currency
FROM notices
