-- The raw sheet with its headers renamed to release paths; the two process-id headers
-- both map to ocid and are coalesced in rule order.
SELECT sheet_file, sheet_row,
  id_publicatie AS "id",
  coalesce(platform_kenmerk, aanbesteding_id) AS "ocid",
  publicatiedatum AS "date",
  naam_aanbestedende_dienst AS "buyer/name",
  nationaal_identificatienummer AS "buyer/id",
  naam_aanbesteding AS "tender/title",
  url_publicatie AS "tender/documents/url",
  sluitingsdatum_aanmelding AS "tender/registrationPeriod/endDate",
  sluitingsdatum_aanbesteding AS "tender/tenderPeriod/endDate",
  aanvang_opdracht AS "tender/contractPeriod/startDate",
  voltooiing_opdracht AS "tender/contractPeriod/endDate",
  termijn_verkrijgen_documenten AS "tender/enquiryPeriod/endDate",
  verzending_uitnodigingen AS "tender/invitationDate",
  tegen_betaling_documenten_verkrijgen AS "tender/hasParticipationFees",
  personen_aanwezig_opening_kluis AS "tender/bidOpening/description",
  nationaal_of_europees AS "tender/nationalOrEuropean",
  omschrijving_aanbesteding AS "tender/description",
  publicatie_soort AS "tender/noticeTypeDetails",
  publicatie_type AS "tender/noticeType",
  referentienummer AS "tender/id",
  procedure AS "tender/procurementMethodDetails",
  type_opdracht AS "tender/mainProcurementCategory",
  digitaal_via_platform AS "tender/isDigital",
  voorbehouden_voor_beroepsgroep AS "tender/otherRequirements/reservedParticipation",
  hoofd_cpv_definitie_code AS "tender/classification/id",
  hoofd_cpv_definitie_omschrijving AS "tender/classification/description",
  nutscode AS "tender/deliveryAddresses/region",
  aard_van_de_opdracht AS "tender/nature",
  gpa AS "tender/coveredBy",
  inlichtingen_elektronische_veiling AS "tender/techniques/hasElectronicAuction",
  ad_plaats AS "parties/0/address/locality",
  ad_postcode AS "parties/0/address/postalCode",
  soort_aanbestedende_dienst AS "parties/0/details/classifications/0/description",
  hoofdactiviteit AS "parties/0/details/classifications/1/description",
  perceel_id AS "tender/lots/id",
  opdracht AS "tender/lots/title",
  hoofdgunningscriterium AS "tender/awardCriteriaDetails",
  datum_gunning AS "awards/date",
  aantal_inschrijvingen AS "bids/statistics/2/value",
  aantal_elektronische_inschrijvingen AS "bids/statistics/3/value",
  officiele_benaming AS "awards/suppliers/name",
  kvknummer AS "awards/suppliers/id",
  plaats AS "parties/1/address/locality",
  oorspronkelijk_geraamde_waarde_bedrag AS "tender/value/amount",
  oorspronkelijk_geraamde_waarde_valuta AS "tender/value/currency",
  waarde_raming_incl_btw AS "tender/value/hasTax",
  laagste_waarde_bedrag AS "bids/statistics/0/value",
  laagste_waarde_valuta AS "bids/statistics/0/currency",
  hoogste_waarde_bedrag AS "bids/statistics/1/value",
  hoogste_waarde_valuta AS "bids/statistics/1/currency",
  jaarlijks_of_maandelijkse_waarde AS "tender/contractPeriod/durationInDays",
  waarde_bedrag AS "awards/value/amount",
  waarde_valuta AS "awards/value/currency",
  inclusief_btw AS "awards/value/hasTax",
  betreft_uitbesteding AS "awards/hasSubcontracting",
  waarde_uitbesteding AS "awards/subcontracting/value/amount",
  waarde_uitbesteding_valuta AS "awards/subcontracting/value/currency",
  mkb AS "parties/1/details/scale",
  publicatie_ids AS "relatedNotices"
FROM notices
