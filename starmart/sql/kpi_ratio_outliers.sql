WITH x AS (
  SELECT kpi_id, kpi_ts, cell_id, call_attempts, call_successes, call_drops,
         list_filter([CASE WHEN call_successes > call_attempts THEN 'successes_over_attempts' END,
                      CASE WHEN call_drops > call_attempts THEN 'drops_over_attempts' END,
                      CASE WHEN call_attempts < 0 OR call_successes < 0 OR call_drops < 0 THEN 'negative_count' END,
                      CASE WHEN call_attempts = 0 AND (call_successes > 0 OR call_drops > 0) THEN 'zero_attempts_with_calls' END],
                     lambda v: v IS NOT NULL) AS issues
  FROM network_kpi)
SELECT * FROM x WHERE len(issues) > 0
