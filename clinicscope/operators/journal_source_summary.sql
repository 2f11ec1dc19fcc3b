-- Journals, lines, debits, credits and late lines per ledger, source type and month.
WITH dl AS (
  SELECT 'a' AS ledger, * FROM (SELECT DISTINCT * FROM journals_a)
  UNION ALL BY NAME
  SELECT 'b' AS ledger, * FROM (SELECT DISTINCT * FROM journals_b)
)
SELECT ledger, source_type, CAST(year(journal_date) AS INT) AS year, CAST(month(journal_date) AS INT) AS month,
       count(DISTINCT journal_id) AS journals, count(*) AS lines,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE gross_amount > 0), 0) AS DECIMAL(28,2)) AS debit,
       CAST(coalesce(sum(gross_amount) FILTER (WHERE gross_amount < 0), 0) AS DECIMAL(28,2)) AS credit,
       count(*) FILTER (WHERE created_date_utc > journal_date + INTERVAL 30 DAY) AS late_lines
FROM dl GROUP BY ALL
