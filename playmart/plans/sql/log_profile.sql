-- NULLs, empty strings and distinct values per log column.
SELECT column_name, rows, nulls, empties, distinct_values FROM (
  SELECT unnest([
    {'column_name': 'ingest_seq', 'rows': count(*), 'nulls': count(*) - count(ingest_seq), 'empties': 0, 'distinct_values': count(DISTINCT ingest_seq)},
    {'column_name': 'source_file', 'rows': count(*), 'nulls': count(*) - count(source_file), 'empties': count(*) FILTER (WHERE source_file = ''), 'distinct_values': count(DISTINCT source_file)},
    {'column_name': 'artist', 'rows': count(*), 'nulls': count(*) - count(artist), 'empties': count(*) FILTER (WHERE artist = ''), 'distinct_values': count(DISTINCT artist)},
    {'column_name': 'auth', 'rows': count(*), 'nulls': count(*) - count(auth), 'empties': count(*) FILTER (WHERE auth = ''), 'distinct_values': count(DISTINCT auth)},
    {'column_name': 'firstName', 'rows': count(*), 'nulls': count(*) - count(firstName), 'empties': count(*) FILTER (WHERE firstName = ''), 'distinct_values': count(DISTINCT firstName)},
    {'column_name': 'gender', 'rows': count(*), 'nulls': count(*) - count(gender), 'empties': count(*) FILTER (WHERE gender = ''), 'distinct_values': count(DISTINCT gender)},
    {'column_name': 'itemInSession', 'rows': count(*), 'nulls': count(*) - count(itemInSession), 'empties': 0, 'distinct_values': count(DISTINCT itemInSession)},
    {'column_name': 'lastName', 'rows': count(*), 'nulls': count(*) - count(lastName), 'empties': count(*) FILTER (WHERE lastName = ''), 'distinct_values': count(DISTINCT lastName)},
    {'column_name': 'length', 'rows': count(*), 'nulls': count(*) - count(length), 'empties': 0, 'distinct_values': count(DISTINCT length)},
    {'column_name': 'level', 'rows': count(*), 'nulls': count(*) - count(level), 'empties': count(*) FILTER (WHERE level = ''), 'distinct_values': count(DISTINCT level)},
    {'column_name': 'location', 'rows': count(*), 'nulls': count(*) - count(location), 'empties': count(*) FILTER (WHERE location = ''), 'distinct_values': count(DISTINCT location)},
    {'column_name': 'method', 'rows': count(*), 'nulls': count(*) - count(method), 'empties': count(*) FILTER (WHERE method = ''), 'distinct_values': count(DISTINCT method)},
    {'column_name': 'page', 'rows': count(*), 'nulls': count(*) - count(page), 'empties': count(*) FILTER (WHERE page = ''), 'distinct_values': count(DISTINCT page)},
    {'column_name': 'registration', 'rows': count(*), 'nulls': count(*) - count(registration), 'empties': 0, 'distinct_values': count(DISTINCT registration)},
    {'column_name': 'sessionId', 'rows': count(*), 'nulls': count(*) - count(sessionId), 'empties': 0, 'distinct_values': count(DISTINCT sessionId)},
    {'column_name': 'song', 'rows': count(*), 'nulls': count(*) - count(song), 'empties': count(*) FILTER (WHERE song = ''), 'distinct_values': count(DISTINCT song)},
    {'column_name': 'status', 'rows': count(*), 'nulls': count(*) - count(status), 'empties': 0, 'distinct_values': count(DISTINCT status)},
    {'column_name': 'ts', 'rows': count(*), 'nulls': count(*) - count(ts), 'empties': 0, 'distinct_values': count(DISTINCT ts)},
    {'column_name': 'userAgent', 'rows': count(*), 'nulls': count(*) - count(userAgent), 'empties': count(*) FILTER (WHERE userAgent = ''), 'distinct_values': count(DISTINCT userAgent)},
    {'column_name': 'userId', 'rows': count(*), 'nulls': count(*) - count(userId), 'empties': count(*) FILTER (WHERE userId = ''), 'distinct_values': count(DISTINCT userId)}
  ], recursive := true) FROM listen_log
)
