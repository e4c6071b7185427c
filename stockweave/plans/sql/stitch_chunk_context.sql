-- Each chunk with its neighbours N-1..N+1 of the same document, newline-joined.
WITH t AS (SELECT product_id, warranty_text FROM products
           WHERE warranty_text IS NOT NULL AND regexp_replace(warranty_text, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT product_id, warranty_text, unnest(range(0, CAST(ceil(length(warranty_text) / 400.0) AS BIGINT))) AS i FROM t),
c AS (SELECT product_id, CAST(i AS INTEGER) AS chunk_index, substring(warranty_text, CAST(400 * i + 1 AS BIGINT), 500) AS chunk_content FROM s)
SELECT a.product_id, a.chunk_index, string_agg(b.chunk_content, chr(10) ORDER BY b.chunk_index) AS context
FROM c a JOIN c b ON a.product_id = b.product_id AND b.chunk_index BETWEEN a.chunk_index - 1 AND a.chunk_index + 1
GROUP BY a.product_id, a.chunk_index
