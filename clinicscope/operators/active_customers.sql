-- Detail lines in months Jan 2020..Dec 2026 of customers with a detail line in
-- one of the 18 months before.
WITH sd AS (SELECT * FROM sales_detail),
x AS (
  SELECT *, year(date_field) * 12 + month(date_field) - 1 AS m FROM sd
  WHERE customer_tk IS NOT NULL AND date_field IS NOT NULL
),
cm AS (SELECT DISTINCT customer_tk, m FROM x)
SELECT x.* EXCLUDE (m) FROM x
WHERE x.m BETWEEN 2020 * 12 AND 2026 * 12 + 11
  AND EXISTS (SELECT 1 FROM cm h WHERE h.customer_tk = x.customer_tk
              AND h.m BETWEEN x.m - 18 AND x.m - 1)
