-- One consolidated text per readable warranty document.
WITH p AS (SELECT product_id, source_uri, warranty_text,
                  warranty_text IS NOT NULL AND regexp_replace(warranty_text, '^\s+|\s+$', '', 'g') <> '' AS ok,
                  string_split(warranty_text, chr(10)) AS lines FROM products),
raw AS (
  SELECT product_id, source_uri, ok,
         list_filter(lines, lambda l: starts_with(l, 'PRODUCT:'))[1] AS l_name,
         list_filter(lines, lambda l: starts_with(l, 'BRAND:'))[1] AS l_brand,
         list_filter(lines, lambda l: starts_with(l, 'WARRANTY DURATION:'))[1] AS l_dur,
         list_filter(lines, lambda l: starts_with(l, 'COVERAGE TYPE:'))[1] AS l_cov,
         list_filter(lines, lambda l: starts_with(l, 'SERVICE LEVEL:'))[1] AS l_svc,
         list_filter(lines, lambda l: starts_with(l, 'RETAIL PRICE:'))[1] AS l_price,
         list_filter(lines, lambda l: starts_with(l, 'CLAIMS:'))[1] AS l_claims
  FROM p),
f AS (
  SELECT product_id, source_uri,
         CASE WHEN ok THEN 'OK' ELSE 'CANNOT_READ_FILE' END AS status,
         CASE WHEN ok THEN regexp_replace(substring(l_name, 9), '^\s+|\s+$', '', 'g') END AS product_name,
         CASE WHEN ok THEN regexp_replace(substring(l_brand, 7), '^\s+|\s+$', '', 'g') END AS brand,
         CASE WHEN ok THEN TRY_CAST(nullif(regexp_extract(regexp_replace(substring(l_dur, 19), '^\s+|\s+$', '', 'g'), '(\d+)\s*months', 1), '') AS BIGINT) END AS warranty_months,
         CASE WHEN ok THEN regexp_replace(substring(l_cov, 15), '^\s+|\s+$', '', 'g') END AS coverage_type,
         CASE WHEN ok THEN regexp_replace(substring(l_svc, 15), '^\s+|\s+$', '', 'g') END AS service_level,
         CASE WHEN ok THEN TRY_CAST(nullif(replace(regexp_extract(regexp_replace(substring(l_price, 14), '^\s+|\s+$', '', 'g'), 'USD\s*([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE) END AS retail_price_usd,
         CASE WHEN ok THEN regexp_replace(substring(l_claims, 8), '^\s+|\s+$', '', 'g') END AS claims_contact
  FROM raw),
c AS (
  SELECT *, 'Product: ' || coalesce(product_name, 'N/A') || chr(10) || 'Brand: ' || coalesce(brand, 'N/A')
            || chr(10) || 'Warranty: ' || coalesce(CAST(warranty_months AS VARCHAR), 'N/A') || ' months'
            || chr(10) || 'Coverage: ' || coalesce(coverage_type, 'N/A') || chr(10) || 'Service level: '
            || coalesce(service_level, 'N/A') || chr(10) || 'Price: USD '
            || coalesce(printf('%.2f', retail_price_usd), 'N/A') || chr(10) || 'Claims: ' || coalesce(claims_contact, 'N/A')
            AS extracted_full_content
  FROM f WHERE status = 'OK')
SELECT product_id, extracted_full_content, source_uri FROM c
