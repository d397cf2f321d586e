-- Direct view: PO lines of no project with document totals, units, material groups and business areas.
WITH a AS (
  SELECT purchasing_document, min(created_on) AS min_created_on, max(delivery_date) AS max_delivery_date,
    CAST(sum(gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
  FROM po_lines WHERE purchasing_document IS NOT NULL GROUP BY purchasing_document),
l AS (SELECT * FROM po_lines x WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.alternate_id_1 = x.purchasing_document))
SELECT DISTINCT
  l.buyer_id AS "PO Listing Report (BUYER ID)",
  l.purchasing_document AS "PO Listing Report (Purchasing Document)",
  l.contract_item_id AS "PO Listing Report (CONTRACT ITEM ID)",
  CASE WHEN l.procurement_method IN ('selective', 'open') THEN 'electronicSubmission' WHEN l.procurement_method IN ('direct', 'limited') THEN 'written' ELSE '' END AS "PO Listing Report (SUBMISSIONMETHOD)",
  a.full_orders_amount AS "PO Listing Report (FULL CONTRACT AMOUNT)",
  ba.parent AS "Business Area (Bureau)",
  l.business_area AS "PO Listing Report (Business Area)",
  l.procurement_method AS "PO Listing Report (PROCUREMENTMETHOD)",
  l.vendor AS "PO Listing Report (Vendor)",
  l.vendor_name AS "PO Listing Report (Name 1)",
  u.code AS "UNIT CLASSIFICATION (CODE)",
  u.title AS "UNIT CLASSIFICATION (NAME)",
  u.scheme AS "UNIT CLASSIFICATION (SCHEME)",
  l.unit_amount AS "PO Listing Report (UNIT AMOUNT)",
  l.order_quantity AS "PO Listing Report (Order Quantity)",
  l.milestone_id AS "PO Listing Report (MILESTONE ID)",
  l.short_text AS "PO Listing Report (Short Text)",
  a.min_created_on AS "Purchase Orders (CREATED ON MIN)",
  a.max_delivery_date AS "Purchase Orders (DELIVERY DATE MAX)",
  l.delivery_date AS "PO Listing Report (Delivery Date)",
  l.created_on AS "PO Listing Report (Created On)",
  l.total_invoiced AS "PO Listing Report (Total Invoiced to Date)",
  l.material_group AS "PO Listing Report (Material Group)",
  g.description AS "Material Group (NIGP) (description)",
  l.milestone_type AS "PO Listing Report (MILESTONE TYPE)",
  l.invoicing_status AS "PO Listing Report (INVOICING STATUS)",
  l.currency AS "GENERAL (CURRENCY)",
  l.outline_agreement AS "Outline agreement"
FROM l
LEFT JOIN a ON a.purchasing_document = l.purchasing_document
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'unit') u
  ON l.order_unit = CASE WHEN u.code = 'M4' THEN 'USD' WHEN u.code = 'NAR' THEN 'EA' END
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'material_group') g ON g.code = l.material_group
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'business_area') ba ON ba.code = l.business_area
