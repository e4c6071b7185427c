-- Warranty status of each purchased item on the newest business date.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
asof_t AS (SELECT max(business_date) AS d FROM pos_txn),
lines AS (SELECT transaction_id, business_date, unnest(items) AS ln FROM t WHERE business_date IS NOT NULL),
j AS (
  SELECT l.transaction_id, l.ln.line_seq AS line_seq, l.ln.item_id AS item_id, l.business_date,
         CAST(12 * (year(asof_t.d) - year(l.business_date)) + month(asof_t.d) - month(l.business_date) AS INTEGER) AS months_elapsed,
         p.warranty_duration_months
  FROM lines l JOIN products p ON l.ln.item_id = p.product_id CROSS JOIN asof_t
)
SELECT *, CASE WHEN months_elapsed <= warranty_duration_months THEN 'COVERED' ELSE 'EXPIRED' END AS status FROM j
