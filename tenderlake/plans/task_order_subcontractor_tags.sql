-- Task orders with the subcontractor tag kept only for subcontractor-held orders.
SELECT to_number, contract_number, subcontractor_id,
  CASE WHEN prime_sub = 'Sub' THEN subcontractor_tag ELSE '' END AS subcontractor_tag
FROM task_orders
