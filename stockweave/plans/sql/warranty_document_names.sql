-- File name, stem and PDF flag of every warranty document.
WITH f AS (SELECT product_id, regexp_extract(source_uri, '([^/]*)$', 1) AS file_name FROM products)
SELECT product_id, file_name,
       CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem,
       lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'pdf' AS is_pdf
FROM f
