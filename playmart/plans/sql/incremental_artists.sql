-- Stored artists plus the first loaded record of each new artist_id.
WITH loaded AS (
  SELECT * FROM song_records
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY ingest_seq) = 1
), batch AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM loaded WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY ingest_seq) = 1
)
SELECT artist_id, name, location, latitude, longitude FROM prior_artists
UNION ALL
SELECT * FROM batch WHERE artist_id NOT IN (SELECT artist_id FROM prior_artists)
