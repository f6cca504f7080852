-- Song and artist ids first loaded by each load run, and all known after it.
WITH batches AS (
  SELECT loaded_at, count(DISTINCT source_file) AS files FROM song_loads GROUP BY loaded_at
), loaded AS (
  SELECT l.loaded_at, r.song_id, r.artist_id FROM song_loads l JOIN song_records r USING (source_file)
)
SELECT b.loaded_at, b.files,
       (SELECT count(*) FROM (SELECT min(loaded_at) AS first FROM loaded WHERE song_id IS NOT NULL GROUP BY song_id)
        WHERE first = b.loaded_at) AS new_songs,
       (SELECT count(*) FROM (SELECT min(loaded_at) AS first FROM loaded WHERE artist_id IS NOT NULL GROUP BY artist_id)
        WHERE first = b.loaded_at) AS new_artists,
       (SELECT count(DISTINCT song_id) FROM loaded l WHERE l.loaded_at <= b.loaded_at) AS songs,
       (SELECT count(DISTINCT artist_id) FROM loaded l WHERE l.loaded_at <= b.loaded_at) AS artists
FROM batches b
