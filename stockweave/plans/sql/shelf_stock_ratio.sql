-- Shelf share of on-hand stock per store and item.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id
      ORDER BY shelf_qty DESC NULLS LAST, backroom_qty DESC NULLS LAST, opening_qty DESC NULLS LAST) AS rk
    FROM store_stock) WHERE rk = 1)
SELECT store_id, item_id, CAST(shelf_qty + backroom_qty AS INTEGER) AS total_on_hand,
       CASE WHEN shelf_qty + backroom_qty <> 0 THEN 100.0 * shelf_qty / (shelf_qty + backroom_qty) END AS shelf_pct
FROM s
