-- One row per non-blank channel_code, keyed 1, 2, 3, ... in code order (a full refresh numbers from 1).
SELECT CAST(row_number() OVER (ORDER BY channel_code) AS INTEGER) AS channel_key, channel_code, channel_name, channel_type
FROM channels
WHERE channel_code IS NOT NULL AND channel_code <> ''
