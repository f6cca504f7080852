-- Level changes per Monday-starting week of the new period's start.
WITH rows AS (
  SELECT userId, ts, ingest_seq, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, ingest_seq) AS prev
  FROM listen_log WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
)
SELECT CAST(date_trunc('week', CAST(make_timestamp(ts * 1000) AS DATE)) AS DATE) AS week_start,
       prev || '->' || level AS change, count(*) AS users
FROM rows WHERE prev IS NOT NULL AND prev <> level GROUP BY 1, 2
