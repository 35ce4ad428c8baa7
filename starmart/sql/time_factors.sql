SELECT event_id, event_ts, CAST(CAST(([0.85, 0.90, 1.00, 0.95, 1.05, 1.10, 1.15, 1.20, 1.05, 1.10, 1.15, 1.35])[month(event_ts)] AS DECIMAL(4,2)) * CASE year(event_ts) WHEN 2024 THEN CAST(0.85 AS DECIMAL(4,2)) WHEN 2025 THEN CAST(1.00 AS DECIMAL(4,2)) WHEN 2026 THEN CAST(1.20 AS DECIMAL(4,2)) ELSE CAST(1 AS DECIMAL(4,2)) END AS DECIMAL(8,4)) AS time_factor,
       CASE WHEN hour(event_ts) >= 18 THEN 'evening' WHEN hour(event_ts) < 6 THEN 'night' ELSE 'day' END AS daypart
FROM usage_events
