-- Buyer party (slot 0) of every line and supplier party (slot 1) where a supplier is given.
SELECT sheet_file, sheet_row, 0 AS slot, nationaal_identificatienummer AS party_id,
  naam_aanbestedende_dienst AS name, ['buyer'] AS roles
FROM notices
UNION ALL
SELECT sheet_file, sheet_row, 1 AS slot, coalesce(kvknummer, officiele_benaming) AS party_id,
  officiele_benaming AS name,
  CASE WHEN coalesce(kvknummer, officiele_benaming) = nationaal_identificatienummer THEN ['buyer', 'supplier']
       WHEN officiele_benaming IS NOT NULL THEN ['supplier'] END AS roles
FROM notices
WHERE kvknummer IS NOT NULL OR officiele_benaming IS NOT NULL
