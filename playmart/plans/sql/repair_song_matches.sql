-- Closest tolerant match for plays without an exact song record.
WITH misses AS (
  SELECT ingest_seq, song, artist, length FROM listen_log p
  WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_records r WHERE r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length)
), cands AS (
  SELECT m.ingest_seq, r.song_id, r.artist_id, abs(r.duration - m.length) AS gap
  FROM misses m JOIN song_records r
    ON lower(trim(r.title, ' ')) = lower(trim(m.song, ' '))
   AND lower(trim(r.artist_name, ' ')) = lower(trim(m.artist, ' '))
  WHERE abs(r.duration - m.length) <= 0.05
)
SELECT ingest_seq, best.song_id, best.artist_id, best.gap FROM (
  SELECT ingest_seq, min({'gap': gap, 'song_id': song_id, 'artist_id': artist_id}) AS best
  FROM cands GROUP BY ingest_seq
)
