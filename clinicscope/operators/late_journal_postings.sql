-- Distinct lines posted more than 30 x 24 hours after their journal date.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
)
SELECT DISTINCT ledger, journal_line_id, journal_id, journal_date, created_date_utc,
       CAST(floor((epoch_us(created_date_utc) - epoch_us(journal_date)) / 86400000000.0) AS INT) AS delay_days
FROM dl WHERE created_date_utc > journal_date + INTERVAL 30 DAY
