-- Consult episodes: a new episode at the first consult and after every gap over 14 days.
WITH e AS (SELECT * FROM enriched_sales),
gaps AS (
  SELECT sale_id, customer_tk, invoice_date,
         CAST(row_number() OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST) AS INT) AS seq,
         CAST(floor((epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_tk ORDER BY invoice_date, sale_id NULLS LAST))) / 86400000000.0) AS INT) AS gap_days
  FROM e WHERE contains(lower(product_name), 'consult') AND customer_tk IS NOT NULL AND invoice_date IS NOT NULL
),
marked AS (
  SELECT *, CAST(sum(CASE WHEN gap_days IS NULL OR gap_days > 14 THEN 1 ELSE 0 END)
             OVER (PARTITION BY customer_tk ORDER BY seq) AS INT) AS episode_no
  FROM gaps
)
SELECT customer_tk, episode_no, min(invoice_date) AS start_date, max(invoice_date) AS end_date,
       count(*) AS consult_lines
FROM marked GROUP BY customer_tk, episode_no
