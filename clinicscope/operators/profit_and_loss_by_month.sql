-- Monthly profit and loss of each ledger and of both together.
WITH line AS (
  SELECT 'a' AS ledger, journal_date, account_type, net_amount FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL
  SELECT 'b', journal_date, account_type, net_amount FROM (SELECT DISTINCT * FROM journals_b)),
both_ledgers AS (SELECT * FROM line UNION ALL SELECT 'all', journal_date, account_type, net_amount FROM line),
amounts AS (
  SELECT ledger, year(journal_date) AS year, month(journal_date) AS month,
         sum(CASE WHEN account_type = 'REVENUE' THEN -net_amount ELSE 0 END) AS income,
         sum(CASE WHEN account_type = 'DIRECTCOSTS' THEN net_amount ELSE 0 END) AS direct_costs,
         sum(CASE WHEN account_type = 'OTHERINCOME' THEN -net_amount ELSE 0 END) AS other_income,
         sum(CASE WHEN account_type = 'EXPENSE' THEN net_amount ELSE 0 END) AS expenses
  FROM both_ledgers WHERE account_type IN ('REVENUE', 'DIRECTCOSTS', 'OTHERINCOME', 'EXPENSE') GROUP BY ALL),
profit AS (SELECT *, income - direct_costs + other_income - expenses AS net_profit FROM amounts)
SELECT p.ledger, p.year, p.month, p.income, p.direct_costs, p.income - p.direct_costs AS gross_profit,
       p.other_income, p.expenses, p.net_profit, q.net_profit AS previous_net_profit
FROM profit p LEFT JOIN profit q ON q.ledger = p.ledger AND q.year = p.year - 1 AND q.month = p.month
