-- Estimated and awarded values as decimals with their currencies.
SELECT sheet_file, sheet_row,
  CASE WHEN regexp_matches(oorspronkelijk_geraamde_waarde_bedrag, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(oorspronkelijk_geraamde_waarde_bedrag AS DECIMAL(18, 3)) END AS tender_amount,
  oorspronkelijk_geraamde_waarde_valuta AS tender_currency,
  CASE WHEN regexp_matches(waarde_bedrag, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(waarde_bedrag AS DECIMAL(18, 3)) END AS award_amount,
  waarde_valuta AS award_currency
FROM notices
