-- The 100 lowest rows by first column of each source table, as (table, first value).
SELECT * FROM (SELECT 'f_sales' AS table_name, CAST(sale_id AS VARCHAR) AS first_value FROM f_sales ORDER BY sale_id LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'd_customer', CAST(customer_tk AS VARCHAR) FROM d_customer ORDER BY customer_tk LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'journals_a', journal_line_id FROM journals_a ORDER BY journal_line_id LIMIT 100)
UNION ALL
SELECT * FROM (SELECT 'journals_b', journal_id FROM journals_b ORDER BY journal_id LIMIT 100)
