-- Played (song, artist, length) with no exact song record, with play counts.
WITH plays AS (SELECT song, artist, length FROM listen_log WHERE page = 'NextSong'),
unmatched AS (
  SELECT * FROM plays p WHERE NOT EXISTS (
    SELECT 1 FROM song_records r
    WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length)
)
SELECT song, artist, length, count(*) AS plays,
       EXISTS (SELECT 1 FROM song_records r WHERE r.title = u.song) AS title_known
FROM unmatched u GROUP BY song, artist, length
