-- Each customer's most visited clinic (ties: smallest) against the clinic on record.
WITH l AS (
  SELECT DISTINCT customer_tk, clinic_tk, visit_id FROM f_sales
  WHERE customer_tk IS NOT NULL AND clinic_tk IS NOT NULL AND visit_id IS NOT NULL
),
pc AS (SELECT customer_tk, clinic_tk, count(*) AS v FROM l GROUP BY ALL),
top AS (
  SELECT customer_tk, clinic_tk AS top_clinic_tk, v AS top_visits FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_tk ORDER BY v DESC, clinic_tk) AS r FROM pc) WHERE r = 1
),
tot AS (SELECT customer_tk, count(DISTINCT visit_id) AS total_visits, count(DISTINCT clinic_tk) AS clinics FROM l GROUP BY ALL),
rec AS (SELECT customer_tk, CASE WHEN count(*) = 1 THEN min(clinic_tk) END AS record_clinic_tk FROM d_customer GROUP BY ALL)
SELECT top.customer_tk, top_clinic_tk, top_visits, total_visits, clinics, rec.record_clinic_tk,
       coalesce(rec.record_clinic_tk = top_clinic_tk, false) AS matches
FROM top JOIN tot USING (customer_tk) LEFT JOIN rec USING (customer_tk)
