-- One row per visit over its distinct lines.
WITH l AS (SELECT DISTINCT * FROM f_sales WHERE visit_id IS NOT NULL)
SELECT l.visit_id, count(*) AS lines, min(l.customer_tk) AS customer_tk, min(l.clinic_tk) AS clinic_tk,
       count(DISTINCT l.customer_tk) AS customers, count(DISTINCT l.clinic_tk) AS clinics,
       min(d.date_field) AS first_date, max(d.date_field) AS last_date,
       CAST(sum(coalesce(l.unit_sale, 0) + coalesce(l.fixed_sale, 0)) AS DECIMAL(23,2)) AS sale,
       CAST(sum(coalesce(l.unit_cost, 0) + coalesce(l.fixed_cost, 0)) AS DECIMAL(23,2)) AS cost
FROM l LEFT JOIN d_date d ON d.date_tk = l.invoice_date_tk
GROUP BY l.visit_id
