-- Dimension keys in two or more rows, with row and distinct-row counts.
SELECT 'd_customer' AS dimension, CAST(customer_tk AS BIGINT) AS key_value, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_customer y WHERE y.customer_tk = x.customer_tk)) AS n_distinct
FROM d_customer x WHERE customer_tk IS NOT NULL GROUP BY customer_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_patient', patient_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_patient y WHERE y.patient_tk = x.patient_tk))
FROM d_patient x WHERE patient_tk IS NOT NULL GROUP BY patient_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_product', product_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_product y WHERE y.product_tk = x.product_tk))
FROM d_product x WHERE product_tk IS NOT NULL GROUP BY product_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_user', user_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_user y WHERE y.user_tk = x.user_tk))
FROM d_user x WHERE user_tk IS NOT NULL GROUP BY user_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_clinic', clinic_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_clinic y WHERE y.clinic_tk = x.clinic_tk))
FROM d_clinic x WHERE clinic_tk IS NOT NULL GROUP BY clinic_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_practice', practice_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_practice y WHERE y.practice_tk = x.practice_tk))
FROM d_practice x WHERE practice_tk IS NOT NULL GROUP BY practice_tk HAVING count(*) >= 2
UNION ALL
SELECT 'd_date', date_tk, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d_date y WHERE y.date_tk = x.date_tk))
FROM d_date x WHERE date_tk IS NOT NULL GROUP BY date_tk HAVING count(*) >= 2
