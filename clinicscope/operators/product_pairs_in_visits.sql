-- Product pairs in at least 50 visit baskets, with support and confidence.
WITH b AS (SELECT DISTINCT visit_id, product_tk FROM f_sales WHERE visit_id IS NOT NULL AND product_tk IS NOT NULL),
sup AS (SELECT product_tk, count(*) AS n FROM b GROUP BY product_tk),
pr AS (
  SELECT x.product_tk AS product_a, y.product_tk AS product_b, count(*) AS visits_together
  FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.product_tk < y.product_tk
  GROUP BY ALL HAVING count(*) >= 50
)
SELECT pr.product_a, pr.product_b, na.product_name AS name_a, nb.product_name AS name_b, pr.visits_together,
       sup.n AS visits_a, CAST(pr.visits_together AS DOUBLE) / sup.n AS confidence_a_to_b
FROM pr JOIN sup ON sup.product_tk = pr.product_a
LEFT JOIN d_product na ON na.product_tk = pr.product_a
LEFT JOIN d_product nb ON nb.product_tk = pr.product_b
