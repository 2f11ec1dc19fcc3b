-- Ten products with the highest sales per practice (line's own key) and year.
WITH e AS (SELECT * FROM enriched_sales),
r AS (
  SELECT practice_tk, year, product_tk, CAST(coalesce(sum(total_sale), 0) AS DECIMAL(23,2)) AS revenue
  FROM e WHERE year IS NOT NULL AND product_tk IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY practice_tk, year ORDER BY revenue DESC, product_tk) AS INT) AS rank
  FROM r
)
SELECT k.practice_tk, k.year, k.rank, k.product_tk, p.product_name, k.revenue
FROM k LEFT JOIN d_product p ON p.product_tk = k.product_tk WHERE k.rank <= 10
