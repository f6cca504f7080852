WITH d AS (
  SELECT song_id, loaded_at, arg_max({'title': title, 'artist_id': artist_id, 'year': year, 'duration': duration}, ingest_seq) AS v
  FROM song_records JOIN (SELECT DISTINCT source_file, loaded_at FROM song_loads) USING (source_file) GROUP BY ALL
), c AS (
  SELECT *, lag(v) OVER w AS old, row_number() OVER w AS n FROM d WINDOW w AS (PARTITION BY song_id ORDER BY loaded_at)
)
SELECT song_id, v.title AS title, v.artist_id AS artist_id, v.year AS year, v.duration AS duration, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY song_id ORDER BY loaded_at) AS valid_to
FROM c WHERE n = 1 OR v IS DISTINCT FROM old
