-- Plays and listeners by browser family and platform of the user agent.
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM listen_log WHERE page = 'NextSong'
)
SELECT CASE WHEN contains(userAgent, 'Firefox') THEN 'Firefox'
            WHEN contains(userAgent, 'Chrome') THEN 'Chrome'
            WHEN contains(userAgent, 'Safari') THEN 'Safari'
            WHEN contains(userAgent, 'MSIE') OR contains(userAgent, 'Trident') THEN 'IE'
            ELSE 'other' END AS browser,
       CASE WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '') AS users
FROM plays GROUP BY 1, 2
