-- Artist names carried by two or more artist ids.
SELECT artist_name, count(DISTINCT artist_id) AS artist_ids, count(*) AS records
FROM song_records WHERE artist_name IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist_name HAVING count(DISTINCT artist_id) >= 2
