-- One release per direct purchasing document with sorted items and totals.
WITH direct AS (
  SELECT * FROM po_lines l
  WHERE purchasing_document IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.alternate_id_1 = l.purchasing_document))
SELECT purchasing_document, 'ocds-ptecst-' || purchasing_document AS ocid,
  coalesce(list_sort(list_distinct(list(item) FILTER (WHERE item IS NOT NULL))), []) AS items,
  min(created_on) AS min_created_on, max(delivery_date) AS max_delivery_date,
  CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
FROM direct GROUP BY purchasing_document
