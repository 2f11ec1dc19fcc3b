-- Yearly sales per practice and growth on the previous year.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
y AS (SELECT practice_tk, year, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS sale FROM sd GROUP BY ALL)
SELECT y.practice_tk, p.practice_name, y.year, y.sale, prev.sale AS previous_sale,
       CASE WHEN prev.sale IS NULL OR prev.sale = 0 THEN NULL
            ELSE CAST(y.sale - prev.sale AS DOUBLE) / CAST(prev.sale AS DOUBLE) END AS growth
FROM y
LEFT JOIN y prev ON prev.practice_tk IS NOT DISTINCT FROM y.practice_tk AND prev.year = y.year - 1
LEFT JOIN d_practice p ON p.practice_tk = y.practice_tk
