-- Records filed after their UTC event date, per file and days late.
WITH dated AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)
           - CAST(make_timestamp(ts * 1000) AS DATE) AS days_late
  FROM listen_log
)
SELECT source_file, CAST(days_late AS INTEGER) AS days_late, count(*) AS rows
FROM dated WHERE days_late >= 1 GROUP BY 1, 2
