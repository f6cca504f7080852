-- Skip rate per song: the next play of the session starts before half the song's length.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), nxt AS (
  SELECT *, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession, song, artist, length NULLS FIRST) AS next_ts FROM plays
), per_song AS (
  SELECT song, artist, count(*) AS plays,
         count(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL) AS judged,
         count(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL AND next_ts - ts < length * 500.0) AS skips
  FROM nxt GROUP BY song, artist
)
SELECT song, artist, plays, judged, skips, CASE WHEN judged > 0 THEN skips / judged END AS skip_rate FROM per_song
