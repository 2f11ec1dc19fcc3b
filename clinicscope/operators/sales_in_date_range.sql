-- Sales lines invoiced from 2024-01-01 00:00 to 2024-03-31 00:00 inclusive.
WITH e AS (SELECT * FROM enriched_sales)
SELECT sale_id, invoice_date FROM e
WHERE invoice_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
