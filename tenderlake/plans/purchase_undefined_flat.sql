-- Undefined view: projects with their bureau details, distinct rows.
SELECT DISTINCT
  p.req_nbr AS "Requisition Header Table (REQ_NBR)",
  p.req_nbr AS "Requisition Header Table  (REQ_NBR)",
  p.language AS "GENERAL (LANGUAGE)",
  p.currency AS "GENERAL (CURRENCY)",
  p.bid_number AS "Bid Header Table  (Bid Number)",
  p.bid_number_scheme AS "Bid Header Table (BID NUMBER SCHEME)",
  p.short_desc AS "Requisition Header Table (SHORT_DESC)",
  p.req_header_col5 AS "Req Header Custom Columns (Req Header Column 5 Value)",
  p.current_header_status AS "Bid Header Table  (Current Header Status and Descriptions)",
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
  p.po_in_progress_date AS "PO Status Dates  (PO - In Progress Date)",
  p.procurement_method AS "Bid Header Custom Columns (PROCUREMENTMETHOD)",
  p.vendor_name AS "Vendor (Vendor Name)",
  p.vendor_id AS "Vendor (VENDOR ID)",
  p.req_in_progress_date AS "Requisition Status Dates (Req - In Progress Date)",
  b.code AS "Bureau Reference Sheet (BuySpeed Abbreviation)",
  p.alternate_id_1 AS "BuySpeed Project Projects (Alternate Id.1)"
FROM projects p
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'bureau') b ON p.req_header_col1 = b.code
