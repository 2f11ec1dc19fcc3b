-- Visits and lines per clinic, month and ISO weekday, with the weekday's share of the month's visits.
WITH l AS (
  SELECT f.clinic_tk, f.visit_id, cal.year, cal.month, CAST(isodow(cal.date_field) AS INT) AS weekday
  FROM f_sales AS f JOIN d_date AS cal ON f.invoice_date_tk = cal.date_tk
  WHERE f.clinic_tk IS NOT NULL
),
m AS (SELECT clinic_tk, year, month, count(DISTINCT visit_id) AS mv FROM l GROUP BY ALL)
SELECT l.clinic_tk, l.year, l.month, l.weekday, count(DISTINCT l.visit_id) AS visits, count(*) AS lines,
       CASE WHEN min(m.mv) > 0 THEN CAST(count(DISTINCT l.visit_id) AS DOUBLE) / min(m.mv) END AS visit_share
FROM l JOIN m USING (clinic_tk, year, month)
GROUP BY l.clinic_tk, l.year, l.month, l.weekday
