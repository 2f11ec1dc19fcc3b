-- Lines, customers, sales, cost and margin per practice name, clinic name and month.
WITH e AS (SELECT * FROM enriched_sales)
SELECT practice_name, clinic_name, year, month, count(*) AS lines, count(DISTINCT customer_tk) AS customers,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(23,2)) AS total_sale,
       CAST(coalesce(sum(total_cost), 0) AS DECIMAL(23,2)) AS total_cost,
       CAST(coalesce(sum(total_sale), 0) - coalesce(sum(total_cost), 0) AS DECIMAL(24,2)) AS margin
FROM e WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
