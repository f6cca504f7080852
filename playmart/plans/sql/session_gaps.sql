-- Sessions rebuilt per listener from 30-minute inactivity gaps, replays counted once.
WITH rows AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, min(ingest_seq) AS ingest_seq, page, sessionId
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL
  GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
           registration, sessionId, song, status, ts, userAgent, userId
), flagged AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, ingest_seq) > 1800000, true) AS is_start
  FROM rows
), numbered AS (
  SELECT *, max(CASE WHEN is_start THEN ts END) OVER (
      PARTITION BY user_id ORDER BY ts, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ts
  FROM flagged
)
SELECT user_id, make_timestamp(start_ts * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS service_sessions
FROM numbered GROUP BY user_id, start_ts
