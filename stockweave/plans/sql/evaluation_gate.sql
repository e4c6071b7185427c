-- Mean evaluation score per metric against 0.80.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM agent_events WHERE event_type = 'EVAL_RESULT'),
a AS (SELECT json_extract_string(content, '$.metric') AS metric, count(*) AS cases,
             round(avg(CAST(json_extract(content, '$.score') AS DOUBLE)), 4) AS mean_score FROM e GROUP BY 1)
SELECT metric, cases, mean_score, round(5.0 * mean_score, 2) AS scale_5,
       CASE WHEN mean_score >= 0.80 THEN 'PASSED' ELSE 'FAILED' END AS status FROM a
