-- Services at the animal's next attendance after each service, with share and median days.
WITH product AS (
  SELECT product_tk, CASE
    WHEN contains(lower(product_name), 'dental') THEN 'dental'
    WHEN contains(lower(product_name), 'consult') THEN 'consult'
    WHEN contains(lower(product_name), 'vacc') THEN 'vaccination'
    WHEN regexp_matches(lower(product_name), 'desex|spey|castration|surgical|anaesthesia') THEN 'surgery' END AS service
  FROM d_product),
service_day AS (
  SELECT DISTINCT patient_tk, CAST(date_field AS DATE) AS day, service
  FROM f_sales JOIN d_date ON date_tk = invoice_date_tk JOIN product USING (product_tk)
  WHERE patient_tk IS NOT NULL AND service IS NOT NULL),
following AS (
  SELECT a.*, (SELECT min(b.day) FROM service_day b WHERE b.patient_tk = a.patient_tk AND b.day > a.day) AS next_day
  FROM service_day a)
SELECT f.service, n.service AS next_service, count(*) AS transitions,
       count(*) / any_value(total) AS share, CAST(median(date_diff('day', f.day, f.next_day)) AS DOUBLE) AS median_days
FROM following f
LEFT JOIN service_day n ON n.patient_tk = f.patient_tk AND n.day = f.next_day
JOIN (SELECT service, count(*) AS total FROM service_day GROUP BY service) t ON t.service = f.service
GROUP BY f.service, n.service
