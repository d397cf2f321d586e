-- The earliest quote of every space-trimmed tenderer per requisition.
SELECT quote_number, requisition_number, tenderer_id, entry_date, estimate_amount, estimate_amount_currency
FROM (SELECT *, row_number() OVER (PARTITION BY requisition_number, trim(tenderer_id)
                                   ORDER BY entry_date ASC NULLS FIRST, quote_number) AS rn FROM quotes)
WHERE rn = 1
