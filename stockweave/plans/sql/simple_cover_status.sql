-- Glossary cover hours per store and item on the newest business date.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id
      ORDER BY shelf_qty DESC NULLS LAST, backroom_qty DESC NULLS LAST, opening_qty DESC NULLS LAST) AS rk
    FROM store_stock) WHERE rk = 1),
t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
l AS (SELECT store_id, unnest(items) AS ln FROM t WHERE business_date = (SELECT max(business_date) FROM pos_txn)),
sold AS (SELECT store_id, ln.item_id AS item_id, sum(ln.quantity) AS units_sold FROM l GROUP BY 1, 2),
j AS (
  SELECT s.store_id, s.item_id, CAST(coalesce(sold.units_sold, 0) AS BIGINT) AS units_sold,
         CASE WHEN coalesce(sold.units_sold, 0) <> 0
              THEN (s.shelf_qty + s.backroom_qty) / (coalesce(sold.units_sold, 0) / 12.0) END AS cover_hours
  FROM s LEFT JOIN sold ON s.store_id = sold.store_id AND s.item_id = sold.item_id)
SELECT *, CASE WHEN cover_hours <= 6.0 THEN 'CRITICAL BURN SPIKE - STOCKOUT RISK'
               WHEN cover_hours <= 12.0 THEN 'MONITOR VELOCITY'
               ELSE 'RECONCILED NORMAL HEALTH' END AS status
FROM j
