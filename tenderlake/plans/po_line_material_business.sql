-- PO lines with material-group description and the business area's bureau.
SELECT l.purchasing_document, l.item, l.material_group, g.description AS material_description,
  l.business_area, a.parent AS business_area_bureau
FROM po_lines l
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'material_group') g ON l.material_group = g.code
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'business_area') a ON l.business_area = a.code
