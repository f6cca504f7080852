-- Rows of the three songplays facts per session, beside the session's plays.
WITH loaded AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY ingest_seq) = 1
), new_songs AS (
  SELECT song_id, title, artist_id, duration FROM loaded
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
    AND year IS NOT NULL AND duration IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ingest_seq) = 1
), songs AS (
  SELECT song_id, title, artist_id, duration FROM prior_songs
  UNION ALL SELECT * FROM new_songs WHERE song_id NOT IN (SELECT song_id FROM prior_songs)
), new_artists AS (
  SELECT artist_id, artist_name AS name FROM loaded
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY ingest_seq) = 1
), artists AS (
  SELECT artist_id, name FROM prior_artists
  UNION ALL SELECT * FROM new_artists WHERE artist_id NOT IN (SELECT artist_id FROM prior_artists)
), catalogue AS (
  SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.duration
  FROM songs s JOIN artists a ON a.artist_id = s.artist_id
), plays AS (
  SELECT * FROM listen_log WHERE page = 'NextSong'
), incremental AS (
  SELECT sessionId, count(*) AS plays, count(*) FILTER (userId <> '') AS incremental_rows,
         count(*) FILTER (userId <> '' AND (song, artist, length) IN (SELECT (title, artist_name, duration) FROM catalogue))
           AS matched_rows
  FROM plays GROUP BY sessionId
), warehouse AS (
  -- Staged text is cut to 256 bytes, so longer titles and names match no play.
  SELECT sessionId, count(*) AS warehouse_rows FROM (
    SELECT DISTINCT p.ts // 1000, p.userId, p.level, r.song_id, r.artist_id, p.sessionId, p.location, p.userAgent
    FROM plays p JOIN song_records r ON r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length
    WHERE octet_length(encode(r.title)) <= 256 AND octet_length(encode(r.artist_name)) <= 256
  ) GROUP BY sessionId
), lake AS (
  SELECT p.sessionId, sum(s.n * a.n * t.n) AS lake_rows
  FROM plays p
  JOIN (SELECT title, duration, count(*) AS n FROM song_records GROUP BY ALL) s ON s.title = p.song AND s.duration = p.length
  JOIN (SELECT artist_name, count(*) AS n FROM song_records GROUP BY ALL) a ON a.artist_name = p.artist
  JOIN (SELECT ts, count(*) AS n FROM plays GROUP BY ts) t ON t.ts = p.ts
  GROUP BY p.sessionId
)
SELECT i.sessionId AS session_id, i.plays, i.incremental_rows, i.matched_rows,
       coalesce(w.warehouse_rows, 0) AS warehouse_rows, CAST(coalesce(l.lake_rows, 0) AS BIGINT) AS lake_rows
FROM incremental i LEFT JOIN warehouse w USING (sessionId) LEFT JOIN lake l USING (sessionId)
