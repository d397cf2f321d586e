-- Subcontract payments with observation key, subcontractor tag and certification.
SELECT p.observation_id || p.date_paid AS observation_key, p.contract_number,
  CASE WHEN p.vendor_type = 'Subcontractor' THEN p.subcontractor_tag ELSE '' END AS subcontractor_tag,
  c.title AS certification_title, c.description AS certification_description, p.amount_paid
FROM payments p
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'certification') c ON p.primary_certification_type = c.code
