-- Calls and latency statistics per tool, slowest first.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'TOOL_COMPLETED'),
c AS (SELECT event_id, json_extract_string(content, '$.tool_name') AS tool_name,
             CAST(json_extract(content, '$.total_ms') AS BIGINT) AS total_ms FROM e),
calls AS (SELECT * FROM c WHERE tool_name IS NOT NULL AND total_ms IS NOT NULL)
SELECT tool_name, count(*) AS calls, round(avg(total_ms), 2) AS avg_latency_ms, max(total_ms) AS max_latency_ms, min(total_ms) AS min_latency_ms
FROM calls GROUP BY tool_name ORDER BY avg_latency_ms DESC, tool_name
