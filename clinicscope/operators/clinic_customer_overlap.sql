-- Clinic pairs sharing customers (walk-in account 1 excluded), with Jaccard similarity.
WITH cc AS (
  SELECT DISTINCT clinic_tk, customer_tk FROM f_sales
  WHERE clinic_tk IS NOT NULL AND customer_tk IS NOT NULL AND customer_tk <> 1
),
n AS (SELECT clinic_tk, count(*) AS k FROM cc GROUP BY clinic_tk),
sh AS (
  SELECT a.clinic_tk AS clinic_a, b.clinic_tk AS clinic_b, count(*) AS shared_customers
  FROM cc a JOIN cc b ON a.customer_tk = b.customer_tk AND a.clinic_tk < b.clinic_tk GROUP BY ALL
)
SELECT sh.clinic_a, sh.clinic_b, sh.shared_customers, na.k AS customers_a, nb.k AS customers_b,
       CAST(sh.shared_customers AS DOUBLE) / (na.k + nb.k - sh.shared_customers) AS jaccard
FROM sh JOIN n na ON na.clinic_tk = sh.clinic_a JOIN n nb ON nb.clinic_tk = sh.clinic_b
