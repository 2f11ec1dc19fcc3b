-- Distinct (clinic, customer, day) of consult lines, nulls grouped, with line counts.
WITH e AS (SELECT * FROM enriched_sales)
SELECT clinic_tk, customer_tk, invoice_date, count(*) AS n_lines
FROM e WHERE contains(lower(product_name), 'consult') GROUP BY ALL
