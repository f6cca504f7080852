-- Weekly active listeners per registration-month cohort.
WITH cohorts AS (
  SELECT userId, strftime(make_timestamp(CAST(min(registration) AS BIGINT) * 1000), '%Y-%m') AS cohort
  FROM listen_log WHERE userId <> '' AND registration IS NOT NULL GROUP BY userId
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
weekly AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS DATE) AS week_start
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL
)
SELECT c.cohort, w.week_start, count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM weekly w JOIN cohorts c USING (userId) JOIN sizes s ON s.cohort = c.cohort
GROUP BY c.cohort, w.week_start
