-- Groups of log records equal in every field but load position and file.
SELECT min(ingest_seq) AS first_seq, count(*) AS copies, count(DISTINCT source_file) AS files,
       sessionId, itemInSession, ts
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
