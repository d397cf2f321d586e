-- Each requisition's related ids as distinct, sorted arrays.
WITH reqs AS (SELECT DISTINCT req_nbr FROM projects WHERE req_nbr IS NOT NULL),
links AS (SELECT DISTINCT req_nbr, alternate_id_1 AS cn FROM projects WHERE req_nbr IS NOT NULL AND alternate_id_1 IS NOT NULL),
fq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY requisition_number, trim(tenderer_id)
                                                   ORDER BY entry_date ASC NULLS FIRST, quote_number) AS rn FROM quotes) WHERE rn = 1),
a AS (SELECT req_nbr, list_sort(list_distinct(list(cn))) AS v FROM links GROUP BY req_nbr),
b AS (SELECT l.req_nbr, list_sort(list_distinct(list(p.purchasing_document))) AS v FROM links l
      JOIN po_lines p ON p.outline_agreement = l.cn WHERE p.purchasing_document IS NOT NULL GROUP BY l.req_nbr),
c AS (SELECT l.req_nbr, list_sort(list_distinct(list(p.observation_id || p.date_paid))) AS v FROM links l
      JOIN payments p ON p.contract_number = l.cn WHERE p.observation_id || p.date_paid IS NOT NULL GROUP BY l.req_nbr),
d AS (SELECT l.req_nbr, list_sort(list_distinct(list(t.to_number))) AS v FROM links l
      JOIN task_orders t ON t.contract_number = l.cn GROUP BY l.req_nbr),
e AS (SELECT requisition_number AS req_nbr, list_sort(list_distinct(list(tenderer_id))) AS v FROM fq
      WHERE tenderer_id IS NOT NULL GROUP BY requisition_number)
SELECT r.req_nbr, 'ocds-ptecst-' || r.req_nbr AS ocid, coalesce(a.v, []) AS contract_numbers,
  coalesce(b.v, []) AS po_documents, coalesce(c.v, []) AS observation_keys, coalesce(d.v, []) AS task_orders,
  coalesce(e.v, []) AS tenderers
FROM reqs r LEFT JOIN a USING (req_nbr) LEFT JOIN b USING (req_nbr) LEFT JOIN c USING (req_nbr)
  LEFT JOIN d USING (req_nbr) LEFT JOIN e USING (req_nbr)
