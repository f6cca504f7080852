-- Song rows of release year 2007.
SELECT song_id, title, artist_id, year, duration FROM song_records WHERE year = 2007
