-- Customers created per practice name and month, from the customer directory.
SELECT practice_name, year, month, count(DISTINCT customer_tk) AS new_customers, count(*) AS rows
FROM customer_directory WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
