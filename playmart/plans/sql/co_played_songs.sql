-- Song pairs by the number of sessions holding both, rank <= 100 with ties.
WITH sets AS (
  SELECT DISTINCT sessionId, song FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL
), pairs AS (
  SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions
  FROM sets a JOIN sets b ON a.sessionId = b.sessionId AND a.song < b.song
  GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY sessions DESC) AS INTEGER) AS rank FROM pairs
)
SELECT song_a, song_b, sessions, rank FROM ranked WHERE rank <= 100
