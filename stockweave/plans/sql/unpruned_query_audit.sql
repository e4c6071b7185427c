-- Assistant queries without a partition filter, with projected and processed bytes.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'TOOL_COMPLETED')
SELECT event_id, event_ts, session_id, json_extract_string(content, '$.tool_name') AS tool_name,
       CAST(json_extract(content, '$.query.bytes_projected') AS BIGINT) AS bytes_projected,
       CAST(json_extract(content, '$.query.bytes_processed') AS BIGINT) AS bytes_processed,
       CAST(json_extract(content, '$.query.bytes_projected') AS BIGINT) - CAST(json_extract(content, '$.query.bytes_processed') AS BIGINT) AS bytes_avoided
FROM e WHERE CAST(json_extract(content, '$.query.partition_filter') AS BOOLEAN) = false
