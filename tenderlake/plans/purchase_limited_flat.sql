-- Limited view: projects whose contract is a purchase order, with order totals computed after
-- joining projects to their lines, units and lookups; distinct rows.
WITH a AS (
  SELECT p.alternate_id_1, l.purchasing_document, min(l.created_on) AS min_created_on,
    max(l.delivery_date) AS max_delivery_date, CAST(sum(l.gross_order_value) AS DECIMAL(28, 2)) AS full_orders_amount
  FROM projects p LEFT JOIN po_lines l ON p.alternate_id_1 = l.purchasing_document
  GROUP BY p.alternate_id_1, l.purchasing_document)
SELECT DISTINCT
  p.req_nbr AS "Requisition Header Table (REQ_NBR)",
  p.language AS "GENERAL (LANGUAGE)",
  p.currency AS "GENERAL (CURRENCY)",
  p.bid_number AS "Bid Header Table (Bid Number)",
  p.bid_number_scheme AS "Bid Header Table (Bid Number Scheme)",
  p.short_desc AS "Requisition Header Table (SHORT_DESC)",
  p.req_header_col5 AS "Req Header Custom Columns (Req Header Column 5 Value)",
  p.current_header_status AS "Bid Header Table (Current Header Status and Descriptions)",
  p.bid_header_col11 AS "Bid Header Custom Columns (Bid Header Column 11 Value)",
  p.bid_header_col13 AS "Bid Header Custom Columns (Bid Header Column 13 Value)",
  CAST(p.bid_header_col12 AS VARCHAR) AS "Bid Header Custom Columns (Bid Header Column 12 Value)",
  p.bid_header_col3 AS "Bid Header Custom Columns (Bid Header Custom Column 3 Value)",
  coalesce(nullif(p.req_header_col12, ''), nullif(p.type_code, ''), nullif(p.po_type_code, ''), '') AS "Projects (MAIN PROCUREMENT CATEGORY)",
  coalesce(nullif(p.type_code, ''), nullif(p.po_type_code, ''), '') AS "Projects (AWARD CRITERIA)",
  p.bid_in_progress_date AS "Bid Status Dates (Bid - In Progress Date)",
  p.bid_opened_date AS "Bid Status Dates (Bid - Opened Date)",
  CASE WHEN p.procurement_method IN ('selective', 'open') THEN 'electronicSubmission' WHEN p.procurement_method IN ('direct', 'limited') THEN 'written' ELSE '' END AS "Bid Header Custom Columns (SUBMISSIONMETHOD)",
  p.req_header_col1 AS "Req Header Custom Columns (Req Header Column 1 Value)",
  b.title AS "Bureau Reference Sheet (BuySpeed Bureau Name)",
  l.purchasing_document AS "Contract Listing Report (Purchasing Document)",
  l.purchasing_document AS "PO Listing Report (Purchasing Document)",
  p.alternate_id_1 AS "Purchase Order Header Table (Alternate Id)",
  l.contract_item_id AS "PO Listing Report (CONTRACT ITEM ID)",
  a.full_orders_amount AS "PO Listing Report (Gross order value)",
  p.po_in_progress_date AS "PO Status Dates (PO - In Progress Date)",
  p.po_status AS "Purchase Order Header Table (PO Status)",
  p.procurement_method AS "Bid Header Custom Columns (PROCUREMENTMETHOD)",
  p.vendor_id AS "Vendor (VENDOR ID)",
  p.vendor_name AS "Vendor (Vendor Name)",
  l.vendor AS "PO Listing Report (Vendor)",
  l.vendor_name AS "PO Listing Report (Name 1)",
  u.code AS "UNIT CLASSIFICATION (CODE)",
  u.title AS "UNIT CLASSIFICATION (NAME)",
  u.scheme AS "UNIT CLASSIFICATION (SCHEME)",
  l.unit_amount AS "PO Listing Report (UNIT AMOUNT)",
  l.short_text AS "PO Listing Report (Short Text)",
  l.order_quantity AS "PO Listing Report (Order Quantity)",
  l.milestone_id AS "PO Listing Report (MILESTONE ID)",
  a.min_created_on AS "PO Listing Report (CREATED ON MIN)",
  a.max_delivery_date AS "PO Listing Report (DELIVERY DATE MAX)",
  l.delivery_date AS "PO Listing Report (Delivery Date)",
  l.created_on AS "PO Listing Report (Created On)",
  l.total_invoiced AS "PO Listing Report (Total Invoiced to Date)",
  l.material_group AS "PO Listing Report (Material Group)",
  g.description AS "SAP/Material Group (NIGP) (description)",
  l.milestone_type AS "PO Listing Report (MILESTONE TYPE)",
  l.invoicing_status AS "PO Listing Report (INVOICING STATUS)",
  p.req_in_progress_date AS "Requisition Status Dates (Req - In Progress Date)",
  b.code AS "Bureau Reference Sheet (BuySpeed Abbreviation)",
  p.alternate_id_1 AS "BuySpeed Project Projects (Alternate Id.1)",
  l.outline_agreement AS "Outline agreement"
FROM projects p
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'bureau') b ON p.req_header_col1 = b.code
LEFT JOIN po_lines l ON p.alternate_id_1 = l.purchasing_document
LEFT JOIN a ON p.alternate_id_1 = a.alternate_id_1 AND a.purchasing_document = l.purchasing_document
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'unit') u
  ON l.order_unit = CASE WHEN u.code = 'M4' THEN 'USD' WHEN u.code = 'NAR' THEN 'EA' END
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'material_group') g ON g.code = l.material_group
