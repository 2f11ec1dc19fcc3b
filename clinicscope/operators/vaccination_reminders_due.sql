-- Animals whose latest vaccination on or before 2026-11-15 is more than 365 days before it.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
v AS (
  SELECT s.* FROM sd s JOIN d_product p ON p.product_tk = s.product_tk
  WHERE s.patient_tk IS NOT NULL AND contains(lower(p.product_name), 'vacc')
    AND s.date_field <= TIMESTAMP '2026-11-15 00:00:00'
),
last AS (SELECT patient_tk, max(date_field) AS last_vaccination_date FROM v GROUP BY patient_tk),
who AS (
  SELECT last.patient_tk, last.last_vaccination_date, min(v.customer_tk) AS customer_tk
  FROM last JOIN v ON v.patient_tk = last.patient_tk AND v.date_field = last.last_vaccination_date GROUP BY ALL
)
SELECT who.patient_tk, pa.patient_id, who.customer_tk, who.last_vaccination_date,
       CAST(floor((epoch_us(TIMESTAMP '2026-11-15 00:00:00') - epoch_us(last_vaccination_date)) / 86400000000.0) - 365 AS INT) AS days_overdue
FROM who LEFT JOIN d_patient pa ON pa.patient_tk = who.patient_tk
WHERE floor((epoch_us(TIMESTAMP '2026-11-15 00:00:00') - epoch_us(last_vaccination_date)) / 86400000000.0) > 365
