-- Revenue, cost of goods and gross margin per product category.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
l AS (SELECT unnest(items) AS ln FROM t),
j AS (SELECT p.category, ln.quantity * ln.unit_price - ln.item_discount AS rev, ln.quantity * p.unit_cost_usd AS cogs
      FROM l JOIN products p ON ln.item_id = p.product_id WHERE p.unit_cost_usd IS NOT NULL),
a AS (SELECT category, sum(rev) AS revenue, sum(cogs) AS cogs FROM j GROUP BY category)
SELECT category, revenue, cogs, CASE WHEN revenue <> 0 THEN (revenue - cogs) / revenue END AS gross_margin FROM a
