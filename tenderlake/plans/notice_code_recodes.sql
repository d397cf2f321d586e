-- Category, award criteria, method and reserved participation labels as standard codes.
SELECT sheet_file, sheet_row,
  CASE type_opdracht WHEN 'Leveringen' THEN 'goods' WHEN 'Werken' THEN 'works' WHEN 'Diensten' THEN 'services' END AS main_procurement_category,
  CASE hoofdgunningscriterium WHEN 'Beste prijs-kwaliteit verhouding' THEN 'ratedCriteria' WHEN 'Laagste prijs' THEN 'priceOnly' END AS award_criteria,
  CASE WHEN procedure = 'Openbaar' THEN 'open'
       WHEN procedure IN ('Niet-openbaar', 'Concurrentiegerichte dialoog', 'Mededingingsprocedure met onderhandeling', 'Innovatiepartnerschap') THEN 'selective'
       WHEN procedure IN ('Onderhandse procedure', 'Onderhandeling zonder bekendmaking') THEN 'limited' END AS procurement_method,
  CASE WHEN voorbehouden_voor_beroepsgroep = 'Sociale werkplaats en ondernemers' THEN 'shelteredWorkshop' END AS reserved_participation,
  procedure AS procurement_method_details
FROM notices
