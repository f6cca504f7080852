WITH s AS (
  SELECT userId::BIGINT AS user_id, sessionId, min(ts) AS a, max(ts) AS b
  FROM listen_log WHERE userId <> '' GROUP BY ALL
), p AS (
  SELECT DISTINCT user_id, a AS t FROM s UNION SELECT user_id, b FROM s
), o AS (
  SELECT p.user_id, t, count(*) AS n, count(*) FILTER (WHERE b > t) AS later, lead(t) OVER (PARTITION BY p.user_id ORDER BY t) AS until
  FROM p JOIN s ON s.user_id = p.user_id AND t BETWEEN a AND b GROUP BY p.user_id, t
)
SELECT user_id, (SELECT count(*) FROM s WHERE s.user_id = o.user_id) AS sessions, max(n) AS peak,
  epoch_ms(arg_min(t, (-n, t))) AS peak_at, coalesce(sum(until - t) FILTER (WHERE later >= 2), 0)::BIGINT AS shared_ms
FROM o GROUP BY user_id HAVING max(n) > 1
