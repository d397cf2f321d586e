-- Framework and dynamic-purchasing flags (true or null) and the bid-opening sentence.
SELECT sheet_file, sheet_row,
  CASE WHEN aard_van_de_opdracht = 'Raamovereenkomst' THEN TRUE END AS has_framework_agreement,
  CASE WHEN aard_van_de_opdracht = 'Instellen van dynamisch aankoopsysteem (DAS)' THEN TRUE END AS has_dynamic_purchasing_system,
  CASE WHEN personen_aanwezig_opening_kluis = 'Nee'
       THEN 'Personen (ondernemers) kunnen niet aanwezig zijn bij de opening van aanmeldingen/inschrijvingen'
       ELSE 'Personen (ondernemers) mogen aanwezig zijn bij de opening van inschrijvingen/aanbiedingen' END AS bid_opening_description
FROM notices
