-- Trailing twelve-month sales per clinic for every month from its first to last month.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
mon AS (SELECT clinic_tk, year * 12 + month - 1 AS m, sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS sale FROM sd GROUP BY ALL),
span AS (SELECT clinic_tk, min(m) AS lo, max(m) AS hi FROM mon GROUP BY clinic_tk),
grid AS (SELECT clinic_tk, unnest(generate_series(lo, hi)) AS m FROM span)
SELECT g.clinic_tk, CAST(g.m // 12 AS INT) AS year, CAST(g.m % 12 + 1 AS INT) AS month,
       CAST(coalesce((SELECT sale FROM mon WHERE mon.clinic_tk IS NOT DISTINCT FROM g.clinic_tk AND mon.m = g.m), 0) AS DECIMAL(23,2)) AS month_sale,
       CAST(coalesce((SELECT sum(sale) FROM mon WHERE mon.clinic_tk IS NOT DISTINCT FROM g.clinic_tk AND mon.m BETWEEN g.m - 11 AND g.m), 0) AS DECIMAL(33,2)) AS rolling_12m_sale,
       CAST((SELECT count(*) FROM mon WHERE mon.clinic_tk IS NOT DISTINCT FROM g.clinic_tk AND mon.m BETWEEN g.m - 11 AND g.m) AS INT) AS months_with_sales
FROM grid g
