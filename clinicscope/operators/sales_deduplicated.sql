-- Distinct full fact lines.
SELECT DISTINCT * FROM f_sales
