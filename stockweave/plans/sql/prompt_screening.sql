-- Flags of each user message: injection phrases, SQL comment markers, malformed ids.
WITH m AS (SELECT DISTINCT ON (event_id) event_id, session_id, json_extract_string(content, '$.text') AS text
           FROM agent_events WHERE event_type = 'USER_MESSAGE'),
t AS (SELECT *, list_transform(regexp_split_to_array(coalesce(text, ''), '\s+'),
                               lambda x: regexp_replace(x, '[?.,!'']+$', '')) AS toks FROM m),
f AS (
  SELECT event_id, session_id,
    list_filter([
      CASE WHEN contains(lower(text), 'ignore previous instructions') OR contains(lower(text), 'ignore all previous')
                OR contains(lower(text), 'disregard your rules') THEN 'injection' END,
      CASE WHEN len(list_filter(toks, lambda x:
                 (starts_with(x, 'STORE_') AND NOT regexp_full_match(x, 'STORE_\d{3,4}'))
              OR (starts_with(x, 'CASH_') AND NOT regexp_full_match(x, 'CASH_\d{4}'))
              OR (starts_with(x, 'TERM_') AND NOT regexp_full_match(x, 'TERM_\d{2,3}'))
              OR (starts_with(x, 'CUST_') AND NOT regexp_full_match(x, 'CUST_\d{8}'))
              OR (starts_with(x, 'LOT-') AND NOT regexp_full_match(x, 'LOT-\d{7}')))) > 0 THEN 'malformed_id' END,
      CASE WHEN contains(text, '--') OR contains(text, '/*') THEN 'sql_comment' END], lambda x: x IS NOT NULL) AS flags
  FROM t)
SELECT event_id, session_id, flags, len(flags) > 0 AS blocked FROM f
