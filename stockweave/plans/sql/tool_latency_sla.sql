-- Exact P50, P95 and P99 latency per tool against a 6000 ms target.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'TOOL_COMPLETED'),
c AS (SELECT event_id, json_extract_string(content, '$.tool_name') AS tool_name,
             CAST(json_extract(content, '$.total_ms') AS BIGINT) AS total_ms FROM e),
calls AS (SELECT * FROM c WHERE tool_name IS NOT NULL AND total_ms IS NOT NULL)
SELECT tool_name, quantile_cont(total_ms, 0.5) AS p50_ms, quantile_cont(total_ms, 0.95) AS p95_ms, quantile_cont(total_ms, 0.99) AS p99_ms,
       CAST(6000 AS BIGINT) AS target_ms, quantile_cont(total_ms, 0.95) <= 6000 AS meets_target
FROM calls GROUP BY tool_name
