-- Plays and listeners per UTC hour and level, replays counted once.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users
FROM plays GROUP BY ALL
