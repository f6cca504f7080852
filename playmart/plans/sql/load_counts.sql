-- Files, records and kept records per raw input.
SELECT 'song_records' AS source, count(DISTINCT source_file) AS files, count(*) AS records,
       count(DISTINCT source_file) AS kept FROM song_records
UNION ALL
SELECT 'listen_log', count(DISTINCT source_file), count(*), count(*) FILTER (WHERE page = 'NextSong')
FROM listen_log
UNION ALL
SELECT 'event_csv_rows', count(DISTINCT source_file), count(*), count(*) FILTER (WHERE artist <> '')
FROM event_csv_rows
