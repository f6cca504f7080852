-- Song ids sharing one recording (title, artist_id, duration).
WITH ids AS (
  SELECT DISTINCT song_id, title, artist_id, duration FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
), groups AS (
  SELECT title, artist_id, duration, min(song_id) AS canonical_id FROM ids
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT i.song_id, g.canonical_id, i.title, i.artist_id, i.duration
FROM ids i JOIN groups g USING (title, artist_id, duration)
