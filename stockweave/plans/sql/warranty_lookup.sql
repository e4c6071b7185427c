-- Warranty terms of every basket line whose item is in the catalogue.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
lines AS (SELECT transaction_id, unnest(items) AS ln FROM t)
SELECT l.transaction_id, l.ln.line_seq AS line_seq, l.ln.item_id AS item_id, l.ln.item_name AS item_name,
       l.ln.unit_price AS unit_price, p.warranty_duration_months, p.coverage_type, p.service_level
FROM lines l JOIN products p ON l.ln.item_id = p.product_id
