-- Customer months following a gap of 13 or more months since the previous purchase month.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
cm AS (SELECT DISTINCT customer_tk, year, month, year * 12 + month - 1 AS m FROM sd WHERE customer_tk IS NOT NULL),
p AS (SELECT *, lag(m) OVER (PARTITION BY customer_tk ORDER BY m) AS pm FROM cm)
SELECT customer_tk, year, month, CAST(pm // 12 AS INT) AS previous_year, CAST(pm % 12 + 1 AS INT) AS previous_month,
       CAST(m - pm AS INT) AS gap_months
FROM p WHERE m - pm >= 13
