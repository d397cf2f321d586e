-- The eight notice dates rewritten from day-month-year text to midnight-UTC ISO text.
SELECT sheet_file, sheet_row,
  strftime(CASE WHEN regexp_matches(publicatiedatum, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(publicatiedatum, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS date,
  strftime(CASE WHEN regexp_matches(sluitingsdatum_aanmelding, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(sluitingsdatum_aanmelding, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS registration_end,
  strftime(CASE WHEN regexp_matches(sluitingsdatum_aanbesteding, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(sluitingsdatum_aanbesteding, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS tender_end,
  strftime(CASE WHEN regexp_matches(aanvang_opdracht, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(aanvang_opdracht, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS contract_start,
  strftime(CASE WHEN regexp_matches(voltooiing_opdracht, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(voltooiing_opdracht, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS contract_end,
  strftime(CASE WHEN regexp_matches(termijn_verkrijgen_documenten, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(termijn_verkrijgen_documenten, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS enquiry_end,
  strftime(CASE WHEN regexp_matches(verzending_uitnodigingen, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(verzending_uitnodigingen, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS invitation_date,
  strftime(CASE WHEN regexp_matches(datum_gunning, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN try_strptime(datum_gunning, '%d-%m-%Y') END, '%Y-%m-%dT00:00:00Z') AS award_date
FROM notices
