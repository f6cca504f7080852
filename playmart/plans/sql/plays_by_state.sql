-- Plays, listeners and paid share per region code of the location.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE page = 'NextSong'
)
SELECT trim(string_split(location, ',')[-1], ' ') AS region, count(*) AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM plays GROUP BY 1
