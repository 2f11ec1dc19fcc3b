-- Fact lines the all-dimensions extract drops, with the first failing link.
WITH f AS (
  SELECT s.sale_id,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM d_user u WHERE u.user_tk = s.user_tk) THEN 'user'
      WHEN NOT EXISTS (SELECT 1 FROM d_customer cu WHERE cu.customer_tk = s.customer_tk) THEN 'customer'
      WHEN NOT EXISTS (SELECT 1 FROM d_clinic c WHERE c.clinic_tk = s.clinic_tk) THEN 'clinic'
      WHEN NOT EXISTS (SELECT 1 FROM d_clinic c JOIN d_practice p ON p.practice_tk = c.practice_tk
                       WHERE c.clinic_tk = s.clinic_tk) THEN 'practice'
      WHEN NOT EXISTS (SELECT 1 FROM d_product pr WHERE pr.product_tk = s.product_tk) THEN 'product'
      WHEN NOT EXISTS (SELECT 1 FROM d_date d WHERE d.date_tk = s.invoice_date_tk) THEN 'date'
      WHEN NOT EXISTS (SELECT 1 FROM d_patient pa WHERE pa.patient_tk = s.patient_tk) THEN 'patient'
    END AS reason
  FROM f_sales s
)
SELECT sale_id, reason FROM f WHERE reason IS NOT NULL
