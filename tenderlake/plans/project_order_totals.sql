-- Order totals per (project contract, document) over projects joined to their lines.
SELECT p.alternate_id_1, l.purchasing_document, min(l.created_on) AS min_created_on,
  max(l.delivery_date) AS max_delivery_date, CAST(sum(l.gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
FROM projects p LEFT JOIN po_lines l ON p.alternate_id_1 = l.purchasing_document
GROUP BY p.alternate_id_1, l.purchasing_document
