-- Main CPV classification of the tender and the buyer's two classifications.
SELECT sheet_file, sheet_row, 'tender' AS slot, hoofd_cpv_definitie_code AS classification_id,
  CASE WHEN hoofd_cpv_definitie_omschrijving IS NOT NULL THEN 'CPV' END AS scheme,
  hoofd_cpv_definitie_omschrijving AS description
FROM notices WHERE hoofd_cpv_definitie_code IS NOT NULL OR hoofd_cpv_definitie_omschrijving IS NOT NULL
UNION ALL
SELECT sheet_file, sheet_row, 'buyer_1', '1', 'TED_CA_TYPE', soort_aanbestedende_dienst
FROM notices WHERE soort_aanbestedende_dienst IS NOT NULL
UNION ALL
SELECT sheet_file, sheet_row, 'buyer_2', '2', 'COFOG', hoofdactiviteit
FROM notices WHERE hoofdactiviteit IS NOT NULL
