-- Three most played songs per location, ties kept.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log
  WHERE page = 'NextSong' AND location IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), counted AS (
  SELECT location, song, artist, count(*) AS plays FROM plays GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY plays DESC) AS INTEGER) AS rank FROM counted
)
SELECT location, rank, song, artist, plays FROM ranked WHERE rank <= 3
