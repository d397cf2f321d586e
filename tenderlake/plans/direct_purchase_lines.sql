-- Distinct PO lines whose document belongs to no project.
SELECT DISTINCT purchasing_document, item, outline_agreement, created_on, delivery_date, gross_order_value, order_unit, vendor
FROM po_lines l
WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.alternate_id_1 = l.purchasing_document)
