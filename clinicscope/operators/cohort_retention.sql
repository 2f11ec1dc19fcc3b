-- Share of each first-purchase-month cohort that buys k = 0..24 months later.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
cm AS (SELECT DISTINCT customer_tk, year * 12 + month - 1 AS m FROM sd WHERE customer_tk IS NOT NULL),
co AS (SELECT customer_tk, min(m) AS cohort FROM cm GROUP BY customer_tk),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY cohort),
act AS (
  SELECT co.cohort, CAST(cm.m - co.cohort AS INT) AS months_after, count(*) AS active
  FROM cm JOIN co USING (customer_tk) WHERE cm.m - co.cohort BETWEEN 0 AND 24 GROUP BY ALL
)
SELECT CAST(act.cohort // 12 AS INT) AS cohort_year, CAST(act.cohort % 12 + 1 AS INT) AS cohort_month,
       act.months_after, sz.cohort_size, act.active, CAST(act.active AS DOUBLE) / sz.cohort_size AS retention
FROM act JOIN sz USING (cohort)
