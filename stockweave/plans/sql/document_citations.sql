-- Document, section and link of every warranty chunk.
WITH t AS (SELECT product_id, source_uri, warranty_text FROM products
           WHERE warranty_text IS NOT NULL AND regexp_replace(warranty_text, '^\s+|\s+$', '', 'g') <> ''),
s AS (SELECT product_id, source_uri, unnest(range(0, CAST(ceil(length(warranty_text) / 400.0) AS BIGINT))) AS i FROM t)
SELECT product_id, CAST(i AS INTEGER) AS chunk_index, regexp_extract(source_uri, '([^/]*)$', 1) AS document,
       CAST(i + 1 AS INTEGER) AS section, 'https://docs.example/' || regexp_replace(source_uri, '^[^:]*://', '') AS link
FROM s
