-- Most played (song, artist) pairs, replays counted once, rank <= 100 with ties.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE page = 'NextSong'
), per_song AS (
  SELECT song, artist, count(*) AS plays,
         count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners
  FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist
), ranked AS (
  SELECT CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank, * FROM per_song
)
SELECT rank, song, artist, plays, listeners FROM ranked WHERE rank <= 100
