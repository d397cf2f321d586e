-- Projects rows whose requisition's predicted outline size is at most 1,000,000 rows.
WITH c AS (SELECT purchasing_document AS k, count(*) AS n FROM contracts GROUP BY 1),
pay AS (SELECT contract_number AS k, count(*) AS n FROM payments GROUP BY 1),
pol AS (SELECT outline_agreement AS k, count(*) AS n FROM po_lines GROUP BY 1),
t AS (SELECT contract_number AS k, count(*) AS n FROM task_orders GROUP BY 1),
q AS (SELECT requisition_number AS k, count(DISTINCT trim(tenderer_id)) + max(CASE WHEN tenderer_id IS NULL THEN 1 ELSE 0 END) AS n
      FROM quotes GROUP BY 1),
rows AS (
  SELECT p.req_nbr,
    CAST(greatest(coalesce(c.n, 0), 1) AS HUGEINT) * greatest(coalesce(pay.n, 0), 1) * greatest(coalesce(pol.n, 0), 1)
      * greatest(coalesce(t.n, 0), 1) * greatest(coalesce(q.n, 0), 1) AS predicted
  FROM projects p
  LEFT JOIN c ON p.alternate_id_1 = c.k LEFT JOIN pay ON p.alternate_id_1 = pay.k
  LEFT JOIN pol ON p.alternate_id_1 = pol.k LEFT JOIN t ON p.alternate_id_1 = t.k
  LEFT JOIN q ON p.req_nbr = q.k
  WHERE p.req_nbr IS NOT NULL),
sized AS (SELECT req_nbr, CAST(sum(predicted) AS DECIMAL(38, 0)) AS predicted_rows FROM rows GROUP BY req_nbr)
SELECT p.req_nbr, p.alternate_id_1, p.po_number_with_release, s.predicted_rows
FROM projects p JOIN sized s ON p.req_nbr = s.req_nbr
WHERE s.predicted_rows <= 1000000
