-- Customers lapsed in the last period (following window Dec 2025 .. Nov 2026) with their record.
WITH e AS (SELECT * FROM enriched_sales),
em AS (SELECT *, year(invoice_date) * 12 + month(invoice_date) - 1 AS m FROM e WHERE invoice_date IS NOT NULL),
last_anchor AS (SELECT (2026 * 12 + 10) - 11 AS a),
lapsed AS (
  SELECT em.customer_tk, count(*) AS prior_lines FROM em, last_anchor
  WHERE em.customer_tk IS NOT NULL AND em.m BETWEEN a - 12 AND a - 1
    AND NOT EXISTS (SELECT 1 FROM em f WHERE f.customer_tk = em.customer_tk AND f.m BETWEEN a AND a + 11)
  GROUP BY em.customer_tk
),
rec AS (
  SELECT customer_tk, count(*) AS n, min(customer_id) AS customer_id, min(name) AS name,
         min(clinic_tk) AS clinic_tk, min(active) AS active
  FROM d_customer GROUP BY customer_tk
)
SELECT CAST((SELECT a FROM last_anchor) - (2018 * 12 + 7) + 1 AS INT) AS period_no,
       concat(CAST((SELECT a FROM last_anchor) - (2018 * 12 + 7) + 1 AS VARCHAR), '. 01-Dec-2025 to 30-Nov-2026') AS l_period,
       l.customer_tk,
       CASE WHEN r.n = 1 THEN r.customer_id END AS customer_id, CASE WHEN r.n = 1 THEN r.name END AS name,
       CASE WHEN r.n = 1 THEN r.clinic_tk END AS clinic_tk, CASE WHEN r.n = 1 THEN r.active END AS active,
       l.prior_lines
FROM lapsed l LEFT JOIN rec r USING (customer_tk)
