-- The busiest store's gross revenue so far on the newest day beside its first stocked item.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
st AS (SELECT store_id FROM t GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1),
it AS (SELECT min(item_id) AS item_id FROM store_stock WHERE store_id = (SELECT store_id FROM st)),
asof_t AS (SELECT max(event_timestamp) AS ts FROM pos_txn),
rev AS (SELECT coalesce(CAST(round(sum(CAST(total AS DECIMAL(28,6))), 2) AS DOUBLE), 0.0) AS gross_revenue_usd
        FROM t, asof_t WHERE store_id = (SELECT store_id FROM st)
          AND CAST(timezone('UTC', event_timestamp) AS DATE) = CAST(timezone('UTC', asof_t.ts) AS DATE)
          AND event_timestamp <= asof_t.ts),
stock AS (SELECT shelf_qty, backroom_qty FROM store_stock
          WHERE store_id = (SELECT store_id FROM st) AND item_id = (SELECT item_id FROM it)
          ORDER BY shelf_qty DESC NULLS LAST, backroom_qty DESC NULLS LAST LIMIT 1)
SELECT (SELECT store_id FROM st) AS store_id, (SELECT item_id FROM it) AS item_id, rev.gross_revenue_usd,
       (SELECT shelf_qty FROM stock) AS shelf_qty, (SELECT backroom_qty FROM stock) AS backroom_qty
FROM rev
