-- Release ids: the notice id, a hyphen and the MD5 digest of the JSON array of the line's
-- data cells as text, in column order, followed by its ordinal within its publication year.
WITH lines AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY year(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END)
                            ORDER BY sheet_file, sheet_row) - 1 AS BIGINT) AS ordinal
  FROM notices)
SELECT sheet_file, sheet_row,
  id_publicatie || '-' || md5(CAST(to_json([id_publicatie, platform_kenmerk, aanbesteding_id, publicatiedatum, naam_aanbestedende_dienst, nationaal_identificatienummer, naam_aanbesteding, url_publicatie, sluitingsdatum_aanmelding, sluitingsdatum_aanbesteding, aanvang_opdracht, voltooiing_opdracht, termijn_verkrijgen_documenten, verzending_uitnodigingen, tegen_betaling_documenten_verkrijgen, personen_aanwezig_opening_kluis, nationaal_of_europees, omschrijving_aanbesteding, publicatie_soort, publicatie_type, referentienummer, procedure, type_opdracht, digitaal_via_platform, voorbehouden_voor_beroepsgroep, hoofd_cpv_definitie_code, hoofd_cpv_definitie_omschrijving, nutscode, aard_van_de_opdracht, gpa, inlichtingen_elektronische_veiling, ad_plaats, ad_postcode, soort_aanbestedende_dienst, hoofdactiviteit, perceel_id, opdracht, hoofdgunningscriterium, datum_gunning, aantal_inschrijvingen, aantal_elektronische_inschrijvingen, officiele_benaming, kvknummer, plaats, oorspronkelijk_geraamde_waarde_bedrag, oorspronkelijk_geraamde_waarde_valuta, waarde_raming_incl_btw, laagste_waarde_bedrag, laagste_waarde_valuta, hoogste_waarde_bedrag, hoogste_waarde_valuta, jaarlijks_of_maandelijkse_waarde, waarde_bedrag, waarde_valuta, inclusief_btw, betreft_uitbesteding, waarde_uitbesteding, waarde_uitbesteding_valuta, mkb, publicatie_ids, CAST(ordinal AS VARCHAR)]) AS VARCHAR)) AS release_id
FROM lines
