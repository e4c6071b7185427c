-- Telemetry events that failed.
SELECT event_id, event_ts, session_id, event_type, agent, error_message
FROM (SELECT DISTINCT ON (event_id) * FROM agent_events)
WHERE status = 'ERROR' OR error_message IS NOT NULL
