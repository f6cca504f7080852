-- One calendar row per distinct whole second of a play, Sunday as weekday 0.
WITH secs AS (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t
  FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(dayofweek(t) AS INTEGER) AS weekday
FROM secs
