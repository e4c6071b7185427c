WITH lines AS (
  SELECT DISTINCT transaction_id, l.item_id
  FROM (SELECT DISTINCT ON (transaction_id) transaction_id, items FROM pos_txn), unnest(items) AS u(l)
  WHERE l.item_id IS NOT NULL AND l.quantity > 0),
single AS (SELECT item_id, count(*) AS n FROM lines GROUP BY 1),
pairs AS (
  SELECT a.item_id, b.item_id AS partner_item_id, count(*) AS baskets_together
  FROM lines a JOIN lines b USING (transaction_id) WHERE a.item_id <> b.item_id GROUP BY ALL),
total AS (SELECT count(DISTINCT transaction_id) AS n FROM lines)
SELECT p.item_id, row_number() OVER (PARTITION BY p.item_id ORDER BY baskets_together DESC, partner_item_id)::INT AS rank, partner_item_id,
  baskets_together, baskets_together / a.n AS confidence, baskets_together * t.n / (a.n * b.n) AS lift
FROM pairs p JOIN single a USING (item_id) JOIN single b ON b.item_id = partner_item_id, total t
WHERE baskets_together * t.n > a.n * b.n
QUALIFY rank <= 5
