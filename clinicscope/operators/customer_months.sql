-- Distinct customer purchase months with line and visit counts.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk)
SELECT customer_tk, year, month, CAST(year * 12 + month - 1 AS INT) AS month_index,
       count(*) AS n_lines, count(DISTINCT visit_id) AS n_visits
FROM sd WHERE customer_tk IS NOT NULL GROUP BY ALL
