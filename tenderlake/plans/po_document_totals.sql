-- Date bounds and total gross order value per purchase-order document.
SELECT purchasing_document, min(created_on) AS min_created_on, max(delivery_date) AS max_delivery_date,
  CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
FROM po_lines GROUP BY purchasing_document
