-- Per listener totals over the log, replays counted once.
WITH rows AS (
  SELECT * EXCLUDE (ingest_seq, source_file), max(ingest_seq) AS ingest_seq
  FROM listen_log WHERE userId <> '' GROUP BY ALL
)
SELECT CAST(userId AS BIGINT) AS user_id,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS seconds_played,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS songs,
       make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       arg_max(level, (ts, ingest_seq)) AS level
FROM rows GROUP BY userId
