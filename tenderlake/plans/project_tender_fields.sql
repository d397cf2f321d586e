-- Category, award criteria, original amount and submission method from competing fields.
SELECT p.req_nbr, c.item AS contract_item,
  coalesce(nullif(p.req_header_col12, ''), nullif(p.type_code, ''), nullif(p.po_type_code, ''), '') AS main_procurement_category,
  coalesce(nullif(p.type_code, ''), nullif(p.po_type_code, ''), '') AS award_criteria,
  coalesce(nullif(p.po_header_col17, ''), nullif(c.original_con_amt, ''), '') AS original_amount,
  CASE WHEN p.procurement_method IN ('selective', 'open') THEN 'electronicSubmission'
       WHEN p.procurement_method IN ('direct', 'limited') THEN 'written' ELSE '' END AS submission_method
FROM projects p LEFT JOIN contracts c ON p.alternate_id_1 = c.purchasing_document
