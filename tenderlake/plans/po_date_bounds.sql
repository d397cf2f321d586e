-- Earliest creation and latest delivery per (outline agreement, document).
SELECT outline_agreement, purchasing_document, min(created_on) AS min_created_on, max(delivery_date) AS max_delivery_date
FROM po_lines GROUP BY outline_agreement, purchasing_document
