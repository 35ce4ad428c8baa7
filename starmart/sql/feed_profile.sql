-- Per column of each table: rows, NULLs, empty or white-space-only strings, exact distinct values.
SELECT 'subscribers' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM subscribers)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'subscriber_updates' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM subscriber_updates)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'subscriptions' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM subscriptions)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'tariffs' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM tariffs)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'services' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM services)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'channels' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM channels)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'cell_sites' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM cell_sites)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'outage_windows' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM outage_windows)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'usage_events' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM usage_events)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'billing' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM billing)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'payments' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM payments)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
UNION ALL
SELECT 'network_kpi' AS table_name, u.column_name, u.st.r AS row_count, u.st.n AS null_count,
       CAST(COALESCE(u.st.b, 0) AS BIGINT) AS blank_count, u.st.d AS distinct_count
FROM (UNPIVOT (SELECT struct_pack(
        r := count(*), n := count(*) - count(COLUMNS(*)),
        b := sum(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' AND regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '\s*') THEN 1 ELSE 0 END),
        d := count(DISTINCT COLUMNS(*))) FROM network_kpi)
      ON COLUMNS(*) INTO NAME column_name VALUE st) u
