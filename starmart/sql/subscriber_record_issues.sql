SELECT 'subscribers' AS source, subscriber_id, msisdn, activation_date, deactivation_date, issue
FROM (SELECT x.*, unnest(list_filter([
        CASE WHEN x.subscriber_id IS NULL OR x.subscriber_id = '' THEN 'blank_id' END,
        CASE WHEN starts_with(x.subscriber_id, ' ') OR ends_with(x.subscriber_id, ' ') THEN 'padded_id' END,
        CASE WHEN d.n > 1 THEN 'repeated_id' END,
        CASE WHEN x.subscriber_id <> '' AND x.msisdn IS NULL THEN 'null_msisdn' END,
        CASE WHEN x.subscriber_id <> '' AND x.activation_date IS NULL THEN 'null_activation' END,
        CASE WHEN x.deactivation_date < x.activation_date THEN 'reversed_lifetime' END], lambda v: v IS NOT NULL)) AS issue
      FROM subscribers x LEFT JOIN (SELECT subscriber_id, count(*) AS n FROM subscribers WHERE subscriber_id <> '' GROUP BY 1) d
      ON x.subscriber_id = d.subscriber_id) z
UNION ALL
SELECT 'subscriber_updates' AS source, subscriber_id, msisdn, activation_date, deactivation_date, issue
FROM (SELECT x.*, unnest(list_filter([
        CASE WHEN x.subscriber_id IS NULL OR x.subscriber_id = '' THEN 'blank_id' END,
        CASE WHEN starts_with(x.subscriber_id, ' ') OR ends_with(x.subscriber_id, ' ') THEN 'padded_id' END,
        CASE WHEN d.n > 1 THEN 'repeated_id' END,
        CASE WHEN x.subscriber_id <> '' AND x.msisdn IS NULL THEN 'null_msisdn' END,
        CASE WHEN x.subscriber_id <> '' AND x.activation_date IS NULL THEN 'null_activation' END,
        CASE WHEN x.deactivation_date < x.activation_date THEN 'reversed_lifetime' END], lambda v: v IS NOT NULL)) AS issue
      FROM subscriber_updates x LEFT JOIN (SELECT subscriber_id, count(*) AS n FROM subscriber_updates WHERE subscriber_id <> '' GROUP BY 1) d
      ON x.subscriber_id = d.subscriber_id) z
