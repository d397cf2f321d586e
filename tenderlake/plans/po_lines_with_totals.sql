-- Every PO line with its document's date bounds and total.
WITH totals AS (
  SELECT purchasing_document, min(created_on) AS min_created_on, max(delivery_date) AS max_delivery_date,
    CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
  FROM po_lines WHERE purchasing_document IS NOT NULL GROUP BY purchasing_document)
SELECT l.purchasing_document, l.item, l.gross_order_value, t.min_created_on, t.max_delivery_date, t.full_orders_amount
FROM po_lines l LEFT JOIN totals t ON l.purchasing_document = t.purchasing_document
