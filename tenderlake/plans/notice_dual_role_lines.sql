-- Lines whose supplier is registered under the buyer's own identifier.
SELECT sheet_file, sheet_row, id_publicatie, coalesce(kvknummer, officiele_benaming) AS party_id,
  naam_aanbestedende_dienst AS buyer_name, officiele_benaming AS supplier_name
FROM notices
WHERE coalesce(kvknummer, officiele_benaming) = nationaal_identificatienummer
