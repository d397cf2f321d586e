-- Project status as of today: complete once its purchase order or contract started.
SELECT p.req_nbr, p.alternate_id_1, c.item AS contract_item,
  CASE WHEN CASE WHEN regexp_matches(substr(p.po_in_progress_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN try_strptime(substr(p.po_in_progress_date, 1, 10), '%Y-%m-%d') END < current_date THEN 'complete'
       WHEN CASE WHEN regexp_matches(substr(c.validity_per_start, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN try_strptime(substr(c.validity_per_start, 1, 10), '%Y-%m-%d') END < current_date THEN 'complete'
       ELSE p.current_header_status END AS status
FROM projects p LEFT JOIN contracts c ON p.alternate_id_1 = c.purchasing_document
