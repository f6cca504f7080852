-- Warehouse star query: plays and listeners per artist per month.
WITH staged AS (
  SELECT *, CAST(nullif(userId, '') AS BIGINT) AS user_id FROM listen_log WHERE page = 'NextSong'
), songs AS (
  SELECT CASE WHEN octet_length(encode(song_id)) <= 256 THEN song_id ELSE left(song_id, CAST(list_max(list_filter(range(1, length(song_id) + 1), lambda i: octet_length(encode(left(song_id, i))) <= 256)) AS BIGINT)) END AS song_id, CASE WHEN octet_length(encode(title)) <= 256 THEN title ELSE left(title, CAST(list_max(list_filter(range(1, length(title) + 1), lambda i: octet_length(encode(left(title, i))) <= 256)) AS BIGINT)) END AS title, CASE WHEN octet_length(encode(artist_id)) <= 256 THEN artist_id ELSE left(artist_id, CAST(list_max(list_filter(range(1, length(artist_id) + 1), lambda i: octet_length(encode(left(artist_id, i))) <= 256)) AS BIGINT)) END AS artist_id,
         CASE WHEN octet_length(encode(artist_name)) <= 256 THEN artist_name ELSE left(artist_name, CAST(list_max(list_filter(range(1, length(artist_name) + 1), lambda i: octet_length(encode(left(artist_name, i))) <= 256)) AS BIGINT)) END AS artist_name, CASE WHEN octet_length(encode(artist_location)) <= 256 THEN artist_location ELSE left(artist_location, CAST(list_max(list_filter(range(1, length(artist_location) + 1), lambda i: octet_length(encode(left(artist_location, i))) <= 256)) AS BIGINT)) END AS artist_location,
         artist_latitude, artist_longitude, duration
  FROM song_records
), fact AS (
  SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.user_id, p.level,
         s.song_id, s.artist_id, p.sessionId, p.location, p.userAgent
  FROM staged p JOIN songs s ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
  WHERE s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
), artists AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM songs
), time AS (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM staged WHERE ts IS NOT NULL
)
SELECT CAST(year(t.start_time) AS INTEGER) AS year, CAST(month(t.start_time) AS INTEGER) AS month,
       a.artist_name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact f JOIN artists a ON a.artist_id = f.artist_id JOIN time t ON t.start_time = f.start_time
GROUP BY 1, 2, 3
