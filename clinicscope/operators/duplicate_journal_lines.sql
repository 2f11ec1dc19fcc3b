-- Line ids present in two or more rows of their ledger, with copies and distinct versions.
SELECT 'a' AS ledger, journal_line_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM journals_a y WHERE y.journal_line_id = x.journal_line_id)) AS distinct_versions
FROM journals_a x GROUP BY journal_line_id HAVING count(*) >= 2
UNION ALL
SELECT 'b' AS ledger, journal_line_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM journals_b y WHERE y.journal_line_id = x.journal_line_id)) AS distinct_versions
FROM journals_b x GROUP BY journal_line_id HAVING count(*) >= 2
