-- Monthly movement and closing balance per ledger account, every month from first to last.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
),
l AS (SELECT ledger, trim(account_code) AS account_code, account_type, year(journal_date) * 12 + month(journal_date) - 1 AS m, net_amount FROM dl),
acc AS (SELECT ledger, account_code, min(account_type) AS account_type, min(m) AS lo, max(m) AS hi FROM l GROUP BY ALL),
grid AS (SELECT ledger, account_code, account_type, unnest(generate_series(lo, hi)) AS m FROM acc),
mv AS (SELECT ledger, account_code, m, sum(net_amount) AS mv FROM l GROUP BY ALL),
f AS (
  SELECT g.ledger, g.account_code, g.account_type, g.m, CAST(coalesce(mv.mv, 0) AS DECIMAL(28,2)) AS movement
  FROM grid g LEFT JOIN mv ON mv.ledger = g.ledger AND mv.account_code IS NOT DISTINCT FROM g.account_code AND mv.m = g.m
)
SELECT ledger, account_code, account_type, CAST(m // 12 AS INT) AS year, CAST(m % 12 + 1 AS INT) AS month, movement,
       CAST(sum(movement) OVER (PARTITION BY ledger, account_code ORDER BY m) AS DECIMAL(38,2)) AS closing_balance
FROM f
