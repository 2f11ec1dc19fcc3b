-- Distinct returning customers per month and months since their previous purchase month.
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
SELECT CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, customer_tk,
       CAST(m - (SELECT max(h.m) FROM cm h WHERE h.customer_tk = q.customer_tk AND h.m < q.m) AS INT) AS months_since_previous
FROM (SELECT DISTINCT customer_tk, m FROM act) q
