-- Customers with no purchase on or before 2026-11-15 later than 2025-11-15.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
lp AS (
  SELECT customer_tk, min(date_field) AS first_purchase_date, max(date_field) AS last_purchase_date,
         count(DISTINCT visit_id) AS visits, count(*) AS lines, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS lifetime_sale
  FROM sd WHERE customer_tk IS NOT NULL AND date_field <= TIMESTAMP '2026-11-15 00:00:00' GROUP BY customer_tk
),
k AS (SELECT DISTINCT customer_tk FROM d_customer WHERE customer_tk IS NOT NULL)
SELECT k.customer_tk, lp.last_purchase_date,
       CAST(floor((epoch_us(TIMESTAMP '2026-11-15 00:00:00') - epoch_us(lp.last_purchase_date)) / 86400000000.0) AS INT) AS days_since
FROM k LEFT JOIN lp USING (customer_tk)
WHERE lp.last_purchase_date IS NULL OR lp.last_purchase_date < TIMESTAMP '2025-11-15 00:00:00'
