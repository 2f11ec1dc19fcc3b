-- Maximal runs of sale days with one price (the day's most frequent positive unit sale, ties larger).
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
pc AS (
  SELECT product_tk, date_field, unit_sale, count(*) AS n FROM sd
  WHERE product_tk IS NOT NULL AND unit_sale > 0 GROUP BY ALL
),
dp AS (
  SELECT product_tk, date_field, unit_sale AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_tk, date_field ORDER BY n DESC, unit_sale DESC) AS r FROM pc
  ) WHERE r = 1
),
ch AS (
  SELECT *, CASE WHEN lag(price) OVER (PARTITION BY product_tk ORDER BY date_field) IS DISTINCT FROM price
                 THEN 1 ELSE 0 END AS new FROM dp
),
pn AS (SELECT *, CAST(sum(new) OVER (PARTITION BY product_tk ORDER BY date_field) AS INT) AS period_no FROM ch)
SELECT product_tk, period_no, CAST(min(price) AS DECIMAL(12,2)) AS price, min(date_field) AS valid_from,
       max(date_field) AS valid_to, count(*) AS days_with_sales
FROM pn GROUP BY product_tk, period_no
