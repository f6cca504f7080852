-- Song and artist ids whose records disagree.
SELECT 'song' AS kind, song_id AS id, count(DISTINCT (title, artist_id, year, duration)) AS variants,
       count(*) AS records
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, year, duration)) > 1
UNION ALL
SELECT 'artist', artist_id,
       count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)), count(*)
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
