-- Every log record typed into staging columns.
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, sessionId AS session_id, song,
       CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
       CAST(nullif(userId, '') AS BIGINT) AS user_id
FROM listen_log
