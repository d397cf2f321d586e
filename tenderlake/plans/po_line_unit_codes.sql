-- PO lines with the unit matched through the recoded unit key (M4 -> USD, NAR -> EA).
SELECT l.purchasing_document, l.item, l.order_unit, u.code AS unit_code, u.title AS unit_title, u.scheme AS unit_scheme
FROM po_lines l
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'unit') u
  ON l.order_unit = CASE WHEN u.code = 'M4' THEN 'USD' WHEN u.code = 'NAR' THEN 'EA' END
