-- Position and whole-day gap of every consult line in its customer's consult order.
WITH e AS (SELECT * FROM enriched_sales),
gaps AS (
  SELECT sale_id, customer_tk, invoice_date,
         CAST(row_number() OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST) AS INT) AS seq,
         CAST(floor((epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST))) / 86400000000.0) AS INT) AS gap_days
  FROM e WHERE contains(lower(product_name), 'consult') AND customer_tk IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT sale_id, customer_tk, invoice_date, seq, gap_days FROM gaps
