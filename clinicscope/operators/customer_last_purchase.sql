-- First and last purchase, visits, lines and lifetime sales per customer.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
nm AS (SELECT customer_tk, CASE WHEN count(*) = 1 THEN min(name) END AS name FROM d_customer GROUP BY customer_tk),
lp AS (
  SELECT customer_tk, min(date_field) AS first_purchase_date, max(date_field) AS last_purchase_date,
         count(DISTINCT visit_id) AS visits, count(*) AS lines, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS lifetime_sale
  FROM sd WHERE customer_tk IS NOT NULL GROUP BY customer_tk
)
SELECT lp.customer_tk, nm.name, first_purchase_date, last_purchase_date, visits, lines, lifetime_sale
FROM lp LEFT JOIN nm USING (customer_tk)
