-- Stored songs plus the first loaded record of each new song_id.
WITH loaded AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY ingest_seq) = 1
), batch AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM loaded
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
    AND year IS NOT NULL AND duration IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ingest_seq) = 1
)
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM prior_songs
UNION ALL
SELECT * FROM batch WHERE song_id NOT IN (SELECT song_id FROM prior_songs)
