WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
b AS (SELECT subscriber_id, sum(amount) AS billed FROM billing GROUP BY 1),
p AS (SELECT subscriber_id, sum(amount) FILTER (WHERE status = 'SUCCESS') AS paid,
             count(*) FILTER (WHERE status = 'FAILED') AS failed FROM payments GROUP BY 1)
SELECT s.subscriber_id, CAST(COALESCE(b.billed, 0) AS DECIMAL(28,4)) AS billed, CAST(COALESCE(p.paid, 0) AS DECIMAL(28,4)) AS paid,
       CAST(COALESCE(b.billed, 0) - COALESCE(p.paid, 0) AS DECIMAL(29,4)) AS balance, COALESCE(p.failed, 0) AS failed_payments
FROM subs s LEFT JOIN b ON s.subscriber_id = b.subscriber_id LEFT JOIN p ON s.subscriber_id = p.subscriber_id
