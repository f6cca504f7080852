-- Every song record typed into staging columns, text cut to 256 UTF-8 bytes.
SELECT CAST(num_songs AS INTEGER) AS num_songs, CASE WHEN octet_length(encode(artist_id)) <= 256 THEN artist_id ELSE left(artist_id, CAST(list_max(list_filter(range(1, length(artist_id) + 1), lambda i: octet_length(encode(left(artist_id, i))) <= 256)) AS BIGINT)) END AS artist_id,
       artist_latitude, artist_longitude, CASE WHEN octet_length(encode(artist_location)) <= 256 THEN artist_location ELSE left(artist_location, CAST(list_max(list_filter(range(1, length(artist_location) + 1), lambda i: octet_length(encode(left(artist_location, i))) <= 256)) AS BIGINT)) END AS artist_location,
       CASE WHEN octet_length(encode(artist_name)) <= 256 THEN artist_name ELSE left(artist_name, CAST(list_max(list_filter(range(1, length(artist_name) + 1), lambda i: octet_length(encode(left(artist_name, i))) <= 256)) AS BIGINT)) END AS artist_name, CASE WHEN octet_length(encode(song_id)) <= 256 THEN song_id ELSE left(song_id, CAST(list_max(list_filter(range(1, length(song_id) + 1), lambda i: octet_length(encode(left(song_id, i))) <= 256)) AS BIGINT)) END AS song_id, CASE WHEN octet_length(encode(title)) <= 256 THEN title ELSE left(title, CAST(list_max(list_filter(range(1, length(title) + 1), lambda i: octet_length(encode(left(title, i))) <= 256)) AS BIGINT)) END AS title,
       duration, CAST(year AS INTEGER) AS year
FROM song_records
