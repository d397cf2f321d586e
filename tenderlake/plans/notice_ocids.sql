-- Process ocid, tender id and initiation type of every line.
SELECT sheet_file, sheet_row,
  'ocds-1l04xe-' || coalesce(platform_kenmerk, aanbesteding_id) AS ocid,
  coalesce(referentienummer, id_publicatie) AS tender_id,
  'tender' AS initiation_type
FROM notices
