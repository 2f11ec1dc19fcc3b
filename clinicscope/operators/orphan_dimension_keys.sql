-- Non-null fact keys with no row in their dimension, with the lines carrying each.
WITH k AS (
  SELECT 'practice' AS dimension, CAST(practice_tk AS BIGINT) AS key_value FROM f_sales
  WHERE practice_tk IS NOT NULL AND practice_tk NOT IN (SELECT practice_tk FROM d_practice WHERE practice_tk IS NOT NULL)
  UNION ALL SELECT 'clinic', clinic_tk FROM f_sales
  WHERE clinic_tk IS NOT NULL AND clinic_tk NOT IN (SELECT clinic_tk FROM d_clinic WHERE clinic_tk IS NOT NULL)
  UNION ALL SELECT 'customer', customer_tk FROM f_sales
  WHERE customer_tk IS NOT NULL AND customer_tk NOT IN (SELECT customer_tk FROM d_customer WHERE customer_tk IS NOT NULL)
  UNION ALL SELECT 'product', product_tk FROM f_sales
  WHERE product_tk IS NOT NULL AND product_tk NOT IN (SELECT product_tk FROM d_product WHERE product_tk IS NOT NULL)
  UNION ALL SELECT 'user', user_tk FROM f_sales
  WHERE user_tk IS NOT NULL AND user_tk NOT IN (SELECT user_tk FROM d_user WHERE user_tk IS NOT NULL)
  UNION ALL SELECT 'patient', patient_tk FROM f_sales
  WHERE patient_tk IS NOT NULL AND patient_tk NOT IN (SELECT patient_tk FROM d_patient WHERE patient_tk IS NOT NULL)
  UNION ALL SELECT 'date', invoice_date_tk FROM f_sales
  WHERE invoice_date_tk IS NOT NULL AND invoice_date_tk NOT IN (SELECT date_tk FROM d_date WHERE date_tk IS NOT NULL)
)
SELECT dimension, key_value, count(*) AS n_lines FROM k GROUP BY ALL
