WITH links AS (
  SELECT DISTINCT req_nbr, alternate_id_1 AS contract_number FROM projects WHERE req_nbr IS NOT NULL
),
found AS (
  SELECT p.req_nbr, b.scheme AS id, b.description AS name, unnest(['buyer', 'payer', 'procuringEntity']) AS role
  FROM projects p JOIN lookups b ON b.list_name = 'bureau' AND b.code = p.req_header_col1
  UNION ALL
  SELECT req_nbr, vendor_id, vendor_name, unnest(['payee', 'supplier', 'tenderer']) FROM projects
  UNION ALL
  SELECT requisition_number, tenderer_id, vendor_name, 'tenderer' FROM quotes
  WHERE requisition_number IN (SELECT req_nbr FROM links)
  UNION ALL
  SELECT l.req_nbr, s.compliance_identifier, s.business_name, s.subcontractor_tag
  FROM payments s JOIN links l USING (contract_number) WHERE s.vendor_type = 'Subcontractor'
  UNION ALL
  SELECT l.req_nbr, s.subcontractor_id, s.contractor_name, s.subcontractor_tag
  FROM task_orders s JOIN links l USING (contract_number) WHERE s.prime_sub = 'Sub'
)
SELECT req_nbr, trim(id) AS party_id,
       coalesce(list_sort(list(DISTINCT name) FILTER (name <> '')), []) AS names,
       coalesce(list_sort(list(DISTINCT role) FILTER (role <> '')), []) AS roles
FROM found
WHERE req_nbr IS NOT NULL AND trim(id) <> ''
GROUP BY ALL
