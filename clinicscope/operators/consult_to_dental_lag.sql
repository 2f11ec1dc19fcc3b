-- Converted dental visits by whole days since the latest consult.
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
),
ok AS (
  SELECT CAST(floor((epoch_us(invoice_date) - epoch_us(last_consult)) / 86400000000.0) AS INT) AS lag_days
  FROM conv WHERE last_consult IS NOT NULL AND invoice_date <= last_consult + INTERVAL 14 DAY
)
SELECT lag_days, count(*) AS visits, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ok) AS share
FROM ok GROUP BY lag_days
