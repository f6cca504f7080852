-- Periods of unchanged level per user, ordered by ts then ingest_seq.
WITH rows AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, ingest_seq, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, ingest_seq) AS prev
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
), starts AS (
  SELECT user_id, level, ts, ingest_seq FROM rows WHERE prev IS NULL OR prev <> level
)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER w * 1000) AS valid_to,
       lead(ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts, ingest_seq)
