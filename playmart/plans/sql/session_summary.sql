-- Per session: user, time span, events, plays and distinct songs.
WITH rows AS (SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log)
SELECT sessionId AS session_id,
       min(CAST(nullif(userId, '') AS BIGINT)) AS user_id,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS songs
FROM rows GROUP BY sessionId
