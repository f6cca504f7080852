-- One calendar row per play; time of day as text, Monday as weekday 0.
WITH plays AS (
  SELECT make_timestamp(ts * 1000) AS t FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT strftime(t, '%H:%M:%S.%g') AS start_time, CAST(hour(t) AS INTEGER) AS hour,
       CAST(day(t) AS INTEGER) AS day, CAST(weekofyear(t) AS INTEGER) AS week,
       CAST(month(t) AS INTEGER) AS month, CAST(year(t) AS INTEGER) AS year,
       CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM plays
