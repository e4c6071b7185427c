-- The three most used tools with their share of all calls.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'TOOL_COMPLETED'),
c AS (SELECT event_id, json_extract_string(content, '$.tool_name') AS tool_name,
             CAST(json_extract(content, '$.total_ms') AS BIGINT) AS total_ms FROM e),
calls AS (SELECT * FROM c WHERE tool_name IS NOT NULL AND total_ms IS NOT NULL)
SELECT tool_name, count(*) AS invocations, round(100.0 * count(*) / (SELECT count(*) FROM calls), 2) AS percentage
FROM calls GROUP BY tool_name ORDER BY invocations DESC, tool_name LIMIT 3
