-- Visits, lines, consult lines and sales per staff member and month, over lines known in all dimensions.
SELECT s.user_tk, u.user_name, u.clinician, d.year, d.month,
       count(DISTINCT s.visit_id) AS visits, count(*) AS lines,
       count(*) FILTER (WHERE contains(lower(p.product_name), 'consult')) AS consult_lines,
       CAST(coalesce(sum(s.unit_sale + s.fixed_sale), 0) AS DECIMAL(23,2)) AS sale
FROM f_sales s
JOIN d_user u USING (user_tk)
JOIN d_date d ON d.date_tk = s.invoice_date_tk
JOIN d_product p USING (product_tk)
JOIN d_customer k ON k.customer_tk = s.customer_tk
JOIN d_patient USING (patient_tk)
JOIN d_clinic c ON c.clinic_tk = s.clinic_tk
JOIN d_practice r ON r.practice_tk = c.practice_tk
GROUP BY ALL
