-- 500-character chunks starting every 400 characters of each non-blank warranty text.
WITH t AS (SELECT product_id, warranty_text FROM products
           WHERE warranty_text IS NOT NULL AND regexp_replace(warranty_text, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT product_id, warranty_text, unnest(range(0, CAST(ceil(length(warranty_text) / 400.0) AS BIGINT))) AS i FROM t)
SELECT product_id, CAST(i AS INTEGER) AS chunk_index, substring(warranty_text, CAST(400 * i + 1 AS BIGINT), 500) AS chunk_content FROM s
