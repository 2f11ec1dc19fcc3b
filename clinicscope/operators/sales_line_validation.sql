-- One row per fact line and broken load rule; copies after the first are 'repeated_line'.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id, visit_id, practice_tk, clinic_tk, customer_tk, product_tk,
                               user_tk, patient_tk, invoice_date_tk, unit_cost, fixed_cost, unit_sale, fixed_sale) AS copy_no
  FROM f_sales
)
SELECT sale_id, 'null_customer' AS reason FROM l WHERE customer_tk IS NULL
UNION ALL SELECT sale_id, 'unknown_customer' FROM l
  WHERE customer_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_tk = l.customer_tk)
UNION ALL SELECT sale_id, 'unknown_product' FROM l
  WHERE product_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_tk = l.product_tk)
UNION ALL SELECT sale_id, 'unknown_clinic' FROM l
  WHERE clinic_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_clinic d WHERE d.clinic_tk = l.clinic_tk)
UNION ALL SELECT sale_id, 'unknown_patient' FROM l
  WHERE patient_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_patient d WHERE d.patient_tk = l.patient_tk)
UNION ALL SELECT sale_id, 'unknown_user' FROM l
  WHERE user_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_user d WHERE d.user_tk = l.user_tk)
UNION ALL SELECT sale_id, 'null_date' FROM l WHERE invoice_date_tk IS NULL
UNION ALL SELECT sale_id, 'unknown_date' FROM l
  WHERE invoice_date_tk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_date d WHERE d.date_tk = l.invoice_date_tk)
UNION ALL SELECT sale_id, 'null_amount' FROM l WHERE unit_sale IS NULL
UNION ALL SELECT sale_id, 'repeated_line' FROM l WHERE copy_no > 1
