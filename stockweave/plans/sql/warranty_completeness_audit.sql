-- Which extracted warranty fields are present, with a preview and length.
WITH p AS (SELECT *, warranty_text IS NOT NULL AND regexp_replace(warranty_text, '^\s+|\s+$', '', 'g') <> '' AS ok,
                  string_split(warranty_text, chr(10)) AS lines FROM products),
f AS (
  SELECT product_id, ok, warranty_text,
         list_filter(lines, lambda l: starts_with(l, 'PRODUCT:'))[1] AS l_name,
         list_filter(lines, lambda l: starts_with(l, 'WARRANTY DURATION:'))[1] AS l_dur,
         list_filter(lines, lambda l: starts_with(l, 'RETAIL PRICE:'))[1] AS l_price,
         list_filter(lines, lambda l: starts_with(l, 'COVERAGE TYPE:'))[1] AS l_cov
  FROM p)
SELECT product_id, CASE WHEN ok THEN 'OK' ELSE 'CANNOT_READ_FILE' END AS status,
       coalesce(ok AND l_name IS NOT NULL, false) AS has_name,
       coalesce(ok AND regexp_matches(l_dur, '(\d+)\s*months'), false) AS has_duration,
       coalesce(ok AND regexp_matches(l_price, 'USD\s*([0-9][0-9,]*(\.[0-9]+)?)'), false) AS has_price,
       coalesce(ok AND l_cov IS NOT NULL, false) AS has_coverage,
       substring(warranty_text, 1, 100) AS preview, CAST(length(warranty_text) AS BIGINT) AS n_chars
FROM f
