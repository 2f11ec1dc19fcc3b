-- Lines whose own practice differs from their clinic's practice, with both names.
SELECT s.sale_id, s.clinic_tk, s.practice_tk AS line_practice_tk, c.practice_tk AS clinic_practice_tk,
       lp.practice_name AS line_practice_name, cp.practice_name AS clinic_practice_name
FROM f_sales s JOIN d_clinic c ON c.clinic_tk = s.clinic_tk
LEFT JOIN d_practice lp ON lp.practice_tk = s.practice_tk
LEFT JOIN d_practice cp ON cp.practice_tk = c.practice_tk
WHERE s.practice_tk IS DISTINCT FROM c.practice_tk
