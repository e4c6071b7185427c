-- The catalogue's warranty documents as an object listing.
SELECT source_uri AS uri, product_id,
       coalesce(warranty_text IS NOT NULL AND trim(warranty_text) <> '', false) AS readable,
       CASE lower(regexp_extract(source_uri, '\.([^./]+)$', 1))
         WHEN 'pdf' THEN 'application/pdf' WHEN 'txt' THEN 'text/plain' WHEN 'md' THEN 'text/markdown'
         WHEN 'html' THEN 'text/html' WHEN 'htm' THEN 'text/html' WHEN 'json' THEN 'application/json'
         WHEN 'csv' THEN 'text/csv' WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
         ELSE 'application/octet-stream' END AS content_type,
       CAST(coalesce(octet_length(encode(warranty_text)), 0) AS BIGINT) AS size, updated_at AS updated
FROM products
