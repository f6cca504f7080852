-- Daily events, plays, listeners, sessions and paid plays by UTC date.
WITH rows AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE ts IS NOT NULL
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS active_users,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM rows GROUP BY 1
