-- Per log file: whether the restart loads it and its row count.
SELECT source_file,
       source_file NOT IN (SELECT source_file FROM load_manifest WHERE status = 'done') AS loaded,
       count(*) AS rows
FROM listen_log GROUP BY source_file
