-- Raw CSV rows with an artist, eleven fields as text.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM event_csv_rows WHERE artist <> ''
