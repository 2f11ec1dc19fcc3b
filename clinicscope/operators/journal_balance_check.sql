-- Journals whose distinct lines do not net to zero, per ledger.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
)
SELECT ledger, journal_id, min(journal_number) AS journal_number, min(journal_date) AS journal_date,
       count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_total
FROM dl GROUP BY ledger, journal_id HAVING sum(net_amount) <> 0
