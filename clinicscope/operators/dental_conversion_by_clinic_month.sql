-- Dental visits and those within 14 days after a consult, per clinic and month.
WITH e AS (SELECT * FROM enriched_sales),
dent AS (
  SELECT DISTINCT clinic_tk, customer_tk, invoice_date FROM e
  WHERE contains(lower(product_name), 'dental') AND customer_tk IS NOT NULL AND invoice_date IS NOT NULL
),
cons AS (
  SELECT DISTINCT customer_tk, invoice_date FROM e
  WHERE contains(lower(product_name), 'consult') AND customer_tk IS NOT NULL AND invoice_date IS NOT NULL
),
conv AS (
  SELECT d.clinic_tk, d.customer_tk, d.invoice_date,
         (SELECT max(c.invoice_date) FROM cons c WHERE c.customer_tk = d.customer_tk
            AND c.invoice_date <= d.invoice_date) AS last_consult
  FROM dent d
)
SELECT clinic_tk, CAST(year(invoice_date) AS INT) AS year, CAST(month(invoice_date) AS INT) AS month,
       count(*) AS dental_visits,
       count(*) FILTER (WHERE last_consult IS NOT NULL AND invoice_date <= last_consult + INTERVAL 14 DAY) AS converted_visits,
       CAST(count(*) FILTER (WHERE last_consult IS NOT NULL AND invoice_date <= last_consult + INTERVAL 14 DAY) AS DOUBLE)
         / count(*) AS conversion_rate
FROM conv GROUP BY ALL
