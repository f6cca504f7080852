-- Artists by plays with listeners and songs, rank <= 50 with ties.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE page = 'NextSong'
), per_artist AS (
  SELECT artist, count(*) AS plays,
         count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners,
         count(DISTINCT song) AS songs
  FROM plays WHERE artist IS NOT NULL GROUP BY artist
), ranked AS (
  SELECT CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank, * FROM per_artist
)
SELECT rank, artist, plays, listeners, songs FROM ranked WHERE rank <= 50
