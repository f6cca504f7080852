-- Each paying listener's fee of 1 per month, divided among artists by plays.
WITH plays AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
  FROM listen_log
  WHERE page = 'NextSong' AND level = 'paid' AND userId <> '' AND artist IS NOT NULL
), counted AS (
  SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, artist, userId, count(*) AS plays
  FROM plays GROUP BY 1, 2, 3
), shares AS (
  SELECT *, plays / sum(plays) OVER (PARTITION BY month, userId) AS share FROM counted
)
SELECT month, artist, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS listeners, CAST(sum(share) AS DOUBLE) AS payout
FROM shares GROUP BY month, artist
