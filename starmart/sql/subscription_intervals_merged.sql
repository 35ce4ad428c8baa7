WITH s AS (
  SELECT subscriber_id, subscription_id, valid_from, COALESCE(valid_to, DATE '9999-12-31') AS vt FROM subscriptions
  WHERE valid_to IS NULL OR valid_to >= valid_from),
x AS (SELECT *, max(vt) OVER (PARTITION BY subscriber_id ORDER BY valid_from, vt, subscription_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM s),
y AS (SELECT *, sum(CASE WHEN pe IS NULL OR valid_from > pe + INTERVAL 1 DAY THEN 1 ELSE 0 END)
               OVER (PARTITION BY subscriber_id ORDER BY valid_from, vt, subscription_id ROWS UNBOUNDED PRECEDING) AS island FROM x)
SELECT subscriber_id, min(valid_from) AS covered_from, CASE WHEN max(vt) = DATE '9999-12-31' THEN NULL ELSE max(vt) END AS covered_to,
       count(*) AS subscriptions
FROM y GROUP BY subscriber_id, island
