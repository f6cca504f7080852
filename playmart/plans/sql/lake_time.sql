-- One calendar row per play with milliseconds and the English day name.
WITH plays AS (SELECT make_timestamp(ts * 1000) AS t FROM listen_log WHERE page = 'NextSong')
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, dayname(t) AS weekday
FROM plays
