-- Rows per purchasing system for every contract number, and whether a project owns it.
WITH keys AS (
  SELECT alternate_id_1 AS k FROM projects UNION SELECT purchasing_document FROM contracts
  UNION SELECT contract_number FROM payments UNION SELECT contract_number FROM task_orders
  UNION SELECT outline_agreement FROM po_lines
  UNION SELECT purchasing_document FROM po_lines WHERE length(purchasing_document) = 8),
counted AS (
  SELECT k AS contract_number,
    (SELECT count(*) FROM projects WHERE alternate_id_1 = k) AS n_projects,
    (SELECT count(*) FROM contracts WHERE purchasing_document = k) AS n_contracts,
    (SELECT count(*) FROM payments WHERE contract_number = k) AS n_payments,
    (SELECT count(*) FROM task_orders WHERE contract_number = k) AS n_task_orders,
    (SELECT count(*) FROM po_lines WHERE outline_agreement = k) AS n_outline_lines,
    (SELECT count(*) FROM po_lines WHERE purchasing_document = k) AS n_order_lines
  FROM keys WHERE k IS NOT NULL)
SELECT *, n_projects = 0 AS orphan FROM counted
