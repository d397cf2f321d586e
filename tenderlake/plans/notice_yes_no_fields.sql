-- Ja/Nee answers as three-valued booleans, and GPA coverage and SME scale as codes.
SELECT sheet_file, sheet_row,
  CASE tegen_betaling_documenten_verkrijgen WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS has_participation_fees,
  CASE digitaal_via_platform WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS is_digital,
  CASE inlichtingen_elektronische_veiling WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS has_electronic_auction,
  CASE waarde_raming_incl_btw WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS tender_has_tax,
  CASE inclusief_btw WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS award_has_tax,
  CASE betreft_uitbesteding WHEN 'Ja' THEN TRUE WHEN 'Nee' THEN FALSE END AS has_subcontracting,
  CASE WHEN gpa = 'Ja' THEN 'GPA' END AS covered_by,
  CASE WHEN mkb = 'Ja' THEN 'sme' END AS supplier_scale
FROM notices
