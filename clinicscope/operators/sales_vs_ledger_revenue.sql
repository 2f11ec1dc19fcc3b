-- Monthly sales of distinct fact lines against revenue booked in both ledgers.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
),
ws AS (
  SELECT d.year, d.month, sum(coalesce(s.unit_sale, 0) + coalesce(s.fixed_sale, 0)) AS v
  FROM (SELECT DISTINCT * FROM f_sales) s JOIN d_date d ON d.date_tk = s.invoice_date_tk GROUP BY ALL
),
lr AS (
  SELECT CAST(year(journal_date) AS INT) AS year, CAST(month(journal_date) AS INT) AS month, -sum(net_amount) AS v
  FROM dl WHERE account_type = 'REVENUE' GROUP BY ALL
),
mo AS (SELECT year, month FROM ws UNION SELECT year, month FROM lr)
SELECT mo.year, mo.month, CAST(coalesce(ws.v, 0) AS DECIMAL(23,2)) AS warehouse_sale,
       CAST(coalesce(lr.v, 0) AS DECIMAL(28,2)) AS ledger_revenue,
       CAST(coalesce(ws.v, 0) - coalesce(lr.v, 0) AS DECIMAL(29,2)) AS difference
FROM mo LEFT JOIN ws USING (year, month) LEFT JOIN lr USING (year, month)
