-- Clinic days three or more population standard deviations from the clinic's weekday mean.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
dy AS (
  SELECT clinic_tk, date_field AS day, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS sale
  FROM sd WHERE clinic_tk IS NOT NULL GROUP BY ALL
),
st AS (
  SELECT *, avg(CAST(sale AS DOUBLE)) OVER w AS mean_sale, stddev_pop(CAST(sale AS DOUBLE)) OVER w AS sd,
         count(*) OVER w AS n
  FROM dy WINDOW w AS (PARTITION BY clinic_tk, dayofweek(day))
)
SELECT clinic_tk, day, sale, mean_sale, (CAST(sale AS DOUBLE) - mean_sale) / sd AS z
FROM st WHERE n >= 8 AND sd > 0 AND abs((CAST(sale AS DOUBLE) - mean_sale) / sd) >= 3
