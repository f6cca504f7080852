-- Per artist: listeners, and those who played the artist in two or more weeks.
WITH weeks AS (
  SELECT DISTINCT artist, userId,
         date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS week
  FROM listen_log
  WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL AND ts IS NOT NULL
), per_listener AS (
  SELECT artist, userId, count(*) AS weeks FROM weeks GROUP BY artist, userId
)
SELECT artist, count(*) AS listeners, count(*) FILTER (WHERE weeks >= 2) AS returning,
       count(*) FILTER (WHERE weeks >= 2) / count(*) AS retention
FROM per_listener GROUP BY artist
