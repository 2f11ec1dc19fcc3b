-- Recency, frequency and monetary quintile scores as of 2026-11-15.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
lp AS (
  SELECT customer_tk, min(date_field) AS first_purchase_date, max(date_field) AS last_purchase_date,
         count(DISTINCT visit_id) AS visits, count(*) AS lines, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS lifetime_sale
  FROM sd WHERE customer_tk IS NOT NULL AND date_field <= TIMESTAMP '2026-11-15 00:00:00' GROUP BY customer_tk
),
b AS (
  SELECT customer_tk,
         CAST(floor((epoch_us(TIMESTAMP '2026-11-15 00:00:00') - epoch_us(last_purchase_date)) / 86400000000.0) AS INT) AS recency_days,
         visits AS frequency, CAST(coalesce(lifetime_sale, 0) AS DECIMAL(23,2)) AS monetary
  FROM lp
),
r AS (
  SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_tk) AS rr,
            row_number() OVER (ORDER BY frequency, customer_tk) AS fr,
            row_number() OVER (ORDER BY monetary, customer_tk) AS mr,
            count(*) OVER () AS n
  FROM b
)
SELECT customer_tk, recency_days, frequency, monetary,
       CAST(floor((rr - 1) * 5 / n) + 1 AS INT) AS r_score,
       CAST(floor((fr - 1) * 5 / n) + 1 AS INT) AS f_score,
       CAST(floor((mr - 1) * 5 / n) + 1 AS INT) AS m_score
FROM r
