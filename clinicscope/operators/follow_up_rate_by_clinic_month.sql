-- Consult lines, follow-up consult lines and their ratio per clinic and month.
WITH e AS (SELECT * FROM enriched_sales),
gaps AS (
  SELECT sale_id, customer_tk, invoice_date,
         CAST(row_number() OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST) AS INT) AS seq,
         CAST(floor((epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST))) / 86400000000.0) AS INT) AS gap_days
  FROM e WHERE contains(lower(product_name), 'consult') AND customer_tk IS NOT NULL AND invoice_date IS NOT NULL
),
flagged AS (
  SELECT DISTINCT sale_id FROM gaps WHERE gap_days <= 14 AND sale_id IS NOT NULL
),
c AS (SELECT * FROM e WHERE contains(lower(product_name), 'consult') AND invoice_date IS NOT NULL)
SELECT clinic_tk, CAST(year(invoice_date) AS INT) AS year, CAST(month(invoice_date) AS INT) AS month,
       count(*) AS consult_lines,
       count(*) FILTER (WHERE sale_id IN (SELECT sale_id FROM flagged)) AS follow_up_lines,
       CAST(count(*) FILTER (WHERE sale_id IN (SELECT sale_id FROM flagged)) AS DOUBLE) / count(*) AS follow_up_rate
FROM c GROUP BY ALL
