-- Bid statistics of every line: lowest and highest valid bid, requests and electronic bids.
SELECT sheet_file, sheet_row, 'lowestValidBidValue' AS measure, '1' AS statistic_id,
  CASE WHEN regexp_matches(laagste_waarde_bedrag, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(laagste_waarde_bedrag AS DECIMAL(18, 3)) END AS value,
  laagste_waarde_valuta AS currency, CAST(NULL AS VARCHAR) AS related_lot
FROM notices WHERE laagste_waarde_bedrag IS NOT NULL
UNION ALL
SELECT sheet_file, sheet_row, 'highestValidBidValue', '2',
  CASE WHEN regexp_matches(hoogste_waarde_bedrag, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(hoogste_waarde_bedrag AS DECIMAL(18, 3)) END,
  hoogste_waarde_valuta, NULL
FROM notices WHERE hoogste_waarde_bedrag IS NOT NULL
UNION ALL
SELECT sheet_file, sheet_row, 'requests', CASE WHEN perceel_id IS NOT NULL THEN '3-' || perceel_id ELSE '3' END,
  CASE WHEN regexp_matches(aantal_inschrijvingen, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(aantal_inschrijvingen AS DECIMAL(18, 3)) END,
  NULL, perceel_id
FROM notices WHERE aantal_inschrijvingen IS NOT NULL
UNION ALL
SELECT sheet_file, sheet_row, 'electronicBids', CASE WHEN perceel_id IS NOT NULL THEN '4-' || perceel_id ELSE '4' END,
  CASE WHEN regexp_matches(aantal_elektronische_inschrijvingen, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(aantal_elektronische_inschrijvingen AS DECIMAL(18, 3)) END,
  NULL, perceel_id
FROM notices WHERE aantal_elektronische_inschrijvingen IS NOT NULL
