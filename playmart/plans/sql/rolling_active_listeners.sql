-- Daily and seven-day distinct listeners for every day of the active span.
WITH act AS (
  SELECT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS d, level = 'paid' AS paid
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM act
)
SELECT day,
  (SELECT count(DISTINCT userId) FROM act WHERE act.d = days.day) AS dau,
  (SELECT count(DISTINCT userId) FROM act WHERE act.d BETWEEN days.day - 6 AND days.day) AS wau,
  (SELECT count(DISTINCT userId) FROM act WHERE act.d BETWEEN days.day - 6 AND days.day AND paid) AS paid_wau
FROM days
