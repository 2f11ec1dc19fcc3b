-- Distinct lapsed customers per lapse period, with their prior-window line counts.
WITH e AS (SELECT * FROM enriched_sales),
em AS (
  SELECT *, year(invoice_date) * 12 + month(invoice_date) - 1 AS m FROM e WHERE invoice_date IS NOT NULL
),
a AS (
  SELECT g AS anchor, CAST(g - (2018 * 12 + 7) + 1 AS INT) AS n,
         concat(CAST(g - (2018 * 12 + 7) + 1 AS VARCHAR), '. ',
                strftime(make_date(CAST(g // 12 AS INT), CAST(g % 12 + 1 AS INT), 1), '%d-%b-%Y'), ' to ',
                strftime(last_day(make_date(CAST((g + 11) // 12 AS INT), CAST((g + 11) % 12 + 1 AS INT), 1)), '%d-%b-%Y')) AS l_period
  FROM generate_series(2018 * 12 + 7, (2026 * 12 + 10) - 11) t(g)
),
cm AS (SELECT DISTINCT customer_tk, m FROM em WHERE customer_tk IS NOT NULL),
lapsed AS (
  SELECT em.*, a.n, a.l_period FROM em JOIN a ON em.m BETWEEN a.anchor - 12 AND a.anchor - 1
  WHERE em.customer_tk IS NULL
     OR NOT EXISTS (SELECT 1 FROM cm f WHERE f.customer_tk = em.customer_tk AND f.m BETWEEN a.anchor AND a.anchor + 11)
)
SELECT n AS period_no, l_period, customer_tk, count(*) AS prior_lines
FROM lapsed GROUP BY n, l_period, customer_tk
