WITH u AS (SELECT *, row_number() OVER () AS _rid FROM usage_events),
c AS (
  SELECT u._rid, x.subscription_id, x.tariff_code AS subscribed_tariff,
         row_number() OVER (PARTITION BY u._rid ORDER BY x.valid_from DESC, x.subscription_id) AS rn
  FROM u JOIN subscriptions x ON u.subscriber_id = x.subscriber_id
   AND x.valid_from <= CAST(u.event_ts AS DATE) AND (x.valid_to IS NULL OR CAST(u.event_ts AS DATE) <= x.valid_to))
SELECT u.event_id, u.event_ts, u.subscriber_id, u.tariff_code, c.subscription_id, c.subscribed_tariff,
       CASE WHEN u.tariff_code IS NOT NULL AND c.subscribed_tariff IS NOT NULL THEN u.tariff_code = c.subscribed_tariff END AS tariff_matches
FROM u LEFT JOIN c ON u._rid = c._rid AND c.rn = 1
