-- Bureau, procurement-method details and prequalification type of every project.
SELECT p.req_nbr, p.alternate_id_1, b.code AS bureau_code, b.title AS bureau_name, b.description AS buyer_name,
  b.scheme AS buyer_id, m.title AS method_type_code_id, m.description AS method_details, q.title AS prequalification_title
FROM projects p
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'bureau') b ON p.req_header_col1 = b.code
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'method_details') m ON p.po_type_code = m.code
LEFT JOIN (SELECT * FROM lookups WHERE list_name = 'prequalification') q ON p.bid_header_col11 = q.code
