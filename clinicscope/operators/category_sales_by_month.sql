-- Lines and sales per service category (first matching keyword group) and month.
WITH sd AS (SELECT s.*, d.date_field, d.year, d.month FROM f_sales s JOIN d_date d ON d.date_tk = s.invoice_date_tk),
cat AS (
  SELECT s.*, CASE
    WHEN p.product_tk IS NULL OR p.product_name IS NULL THEN 'unknown'
    WHEN contains(lower(p.product_name), 'dental') THEN 'dental'
    WHEN contains(lower(p.product_name), 'consult') THEN 'consult'
    WHEN contains(lower(p.product_name), 'vacc') THEN 'vaccination'
    WHEN contains(lower(p.product_name), 'desex') OR contains(lower(p.product_name), 'spey')
      OR contains(lower(p.product_name), 'castration') OR contains(lower(p.product_name), 'surgical')
      OR contains(lower(p.product_name), 'anaesthesia') THEN 'surgery'
    ELSE 'other' END AS category
  FROM sd s LEFT JOIN d_product p ON p.product_tk = s.product_tk
)
SELECT category, year, month, count(*) AS lines, CAST(sum(coalesce(unit_sale, 0) + coalesce(fixed_sale, 0)) AS DECIMAL(23,2)) AS sale
FROM cat GROUP BY ALL
