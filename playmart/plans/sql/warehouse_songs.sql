-- Distinct staged song rows.
SELECT DISTINCT CASE WHEN octet_length(encode(song_id)) <= 256 THEN song_id ELSE left(song_id, CAST(list_max(list_filter(range(1, length(song_id) + 1), lambda i: octet_length(encode(left(song_id, i))) <= 256)) AS BIGINT)) END AS song_id, CASE WHEN octet_length(encode(title)) <= 256 THEN title ELSE left(title, CAST(list_max(list_filter(range(1, length(title) + 1), lambda i: octet_length(encode(left(title, i))) <= 256)) AS BIGINT)) END AS title, CASE WHEN octet_length(encode(artist_id)) <= 256 THEN artist_id ELSE left(artist_id, CAST(list_max(list_filter(range(1, length(artist_id) + 1), lambda i: octet_length(encode(left(artist_id, i))) <= 256)) AS BIGINT)) END AS artist_id,
       CAST(year AS INTEGER) AS year, duration
FROM song_records
