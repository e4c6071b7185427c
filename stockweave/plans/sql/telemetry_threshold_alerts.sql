-- Warning and critical levels of the tool error rate and of scanned GiB.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events),
rate AS (
  SELECT 'tool_error_rate' AS metric, make_timestamp(CAST(floor(epoch_us(event_ts) / 180000000) AS BIGINT) * 180000000) AS window_start,
         100.0 * count(*) FILTER (WHERE event_type = 'TOOL_ERROR') / count(*) AS value
  FROM e WHERE event_type IN ('TOOL_COMPLETED', 'TOOL_ERROR') GROUP BY 2
),
scan AS (
  SELECT 'scanned_gib' AS metric, timezone('UTC', event_ts) AS window_start,
         CAST(json_extract(content, '$.query.bytes_processed') AS BIGINT) / 1073741824.0 AS value
  FROM e WHERE event_type = 'TOOL_COMPLETED' AND json_extract(content, '$.query.bytes_processed') IS NOT NULL
),
lv AS (
  SELECT *, CASE WHEN value > 3.0 THEN 'critical' WHEN value > 1.0 THEN 'warning' END AS level FROM rate
  UNION ALL
  SELECT *, CASE WHEN value > 500.0 THEN 'critical' WHEN value > 100.0 THEN 'warning' END FROM scan
)
SELECT * FROM lv WHERE level IS NOT NULL
