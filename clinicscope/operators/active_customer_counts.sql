-- Returning customers, their lines and sales per month.
WITH sd AS (SELECT * FROM sales_detail),
x AS (
  SELECT *, year(date_field) * 12 + month(date_field) - 1 AS m FROM sd
  WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
cm AS (SELECT DISTINCT customer_tk, m FROM x),
act AS (
  SELECT x.* FROM x WHERE x.m BETWEEN 2020 * 12 AND 2026 * 12 + 11
    AND EXISTS (SELECT 1 FROM cm h WHERE h.customer_tk = x.customer_tk AND h.m BETWEEN x.m - 18 AND x.m - 1)
)
SELECT CAST(year(date_field) AS INT) AS year, CAST(month(date_field) AS INT) AS month,
       count(DISTINCT customer_tk) AS active_customers, count(*) AS active_lines,
       CAST(coalesce(sum(unit_sale + fixed_sale), 0) AS DECIMAL(23,2)) AS active_sale
FROM act GROUP BY ALL
