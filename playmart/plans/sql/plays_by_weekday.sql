-- Plays and listeners per ISO year, ISO week and ISO weekday.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL
), dated AS (SELECT *, CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM plays)
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS plays,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users
FROM dated GROUP BY 1, 2, 3
