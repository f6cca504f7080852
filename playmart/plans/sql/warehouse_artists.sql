-- Distinct staged artist rows.
SELECT DISTINCT CASE WHEN octet_length(encode(artist_id)) <= 256 THEN artist_id ELSE left(artist_id, CAST(list_max(list_filter(range(1, length(artist_id) + 1), lambda i: octet_length(encode(left(artist_id, i))) <= 256)) AS BIGINT)) END AS artist_id, CASE WHEN octet_length(encode(artist_name)) <= 256 THEN artist_name ELSE left(artist_name, CAST(list_max(list_filter(range(1, length(artist_name) + 1), lambda i: octet_length(encode(left(artist_name, i))) <= 256)) AS BIGINT)) END AS artist_name,
       CASE WHEN octet_length(encode(artist_location)) <= 256 THEN artist_location ELSE left(artist_location, CAST(list_max(list_filter(range(1, length(artist_location) + 1), lambda i: octet_length(encode(left(artist_location, i))) <= 256)) AS BIGINT)) END AS artist_location, artist_latitude, artist_longitude
FROM song_records
