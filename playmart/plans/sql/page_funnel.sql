-- Events, listeners and guests per UTC day and page, replays counted once.
WITH rows AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE ts IS NOT NULL
)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, page, count(*) AS events,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users,
       count(*) FILTER (WHERE userId = '') AS guests
FROM rows GROUP BY 1, 2
