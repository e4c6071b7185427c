-- Model requests and token sums per model version.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'LLM_RESPONSE')
SELECT json_extract_string(content, '$.model_version') AS model_version, count(*) AS requests,
       CAST(sum(CAST(json_extract(content, '$.usage_prompt_tokens') AS BIGINT)) AS BIGINT) AS input_tokens,
       CAST(sum(CAST(json_extract(content, '$.usage_completion_tokens') AS BIGINT)) AS BIGINT) AS output_tokens,
       CAST(sum(CAST(json_extract(content, '$.usage_total_tokens') AS BIGINT)) AS BIGINT) AS total_tokens
FROM e GROUP BY 1
