-- Open and closed days per clinic and week, and the longest run of closed days touching the week.
WITH day AS (SELECT date_tk, CAST(date_field AS DATE) AS day FROM d_date),
closed AS (SELECT DISTINCT clinic_tk, day FROM clinic_closures JOIN day ON date_tk = closed_tk WHERE clinic_tk IS NOT NULL),
begun AS (
  SELECT clinic_tk, day, coalesce(day - lag(day) OVER (PARTITION BY clinic_tk ORDER BY day), 2) > 1 AS starts FROM closed),
edge AS (
  SELECT clinic_tk, day, count(*) FILTER (WHERE starts) OVER (PARTITION BY clinic_tk ORDER BY day) AS run FROM begun),
run AS (SELECT clinic_tk, run, count(*) AS length FROM edge GROUP BY ALL),
clinic AS (SELECT clinic_tk FROM d_clinic UNION SELECT clinic_tk FROM clinic_closures)
SELECT k.clinic_tk, CAST(date_trunc('week', d.day) AS DATE) AS week_start,
       CAST(count(*) - count(e.day) AS INTEGER) AS open_days, CAST(count(e.day) AS INTEGER) AS closed_days,
       CAST(coalesce(max(r.length), 0) AS INTEGER) AS longest_closure
FROM clinic k CROSS JOIN day d
LEFT JOIN edge e ON e.clinic_tk = k.clinic_tk AND e.day = d.day
LEFT JOIN run r ON r.clinic_tk = e.clinic_tk AND r.run = e.run
WHERE k.clinic_tk IS NOT NULL
GROUP BY ALL
