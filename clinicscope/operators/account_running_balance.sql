-- Running balance of each bank account after every distinct line, in posting order.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
)
SELECT ledger, account_code, journal_line_id, journal_date, journal_number, net_amount,
       CAST(sum(net_amount) OVER (PARTITION BY ledger, account_code
                                 ORDER BY journal_date, journal_number, journal_line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_balance
FROM dl WHERE account_type = 'BANK'
