WITH purchases AS (
    SELECT vendor, purchasing_document, min(created_on) AS created_on, sum(gross_order_value) AS amount
    FROM po_lines
    WHERE (outline_agreement IS NULL OR outline_agreement = '') AND vendor <> '' AND purchasing_document <> ''
      AND NOT EXISTS (SELECT 1 FROM projects WHERE alternate_id_1 = purchasing_document)
    GROUP BY ALL
), small AS (
    SELECT * FROM purchases WHERE created_on IS NOT NULL AND amount > 0 AND amount < 150000
), reach AS (
    SELECT a.vendor, a.purchasing_document, a.created_on, a.amount, count(*) AS window_count, sum(b.amount) AS window_amount
    FROM small a JOIN small b ON b.vendor = a.vendor AND b.created_on BETWEEN a.created_on - 29 AND a.created_on
    GROUP BY ALL
)
SELECT vendor, purchasing_document, created_on, CAST(amount AS DECIMAL(28, 2)) AS amount, window_count,
       CAST(window_amount AS DECIMAL(38, 2)) AS window_amount, window_count >= 2 AND window_amount >= 150000 AS is_split
FROM reach
