WITH subs AS (SELECT * FROM subscribers WHERE subscriber_id IS NOT NULL AND subscriber_id <> ''),
ms AS (SELECT CAST(g.m AS DATE) AS month_start FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(m)),
sm AS (SELECT DISTINCT s.subscriber_id, ms.month_start FROM subs s JOIN ms
       ON s.activation_date <= ms.month_start AND (s.deactivation_date IS NULL OR ms.month_start <= s.deactivation_date))
SELECT subscriber_id, month_start FROM sm
