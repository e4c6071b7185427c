-- The 20 newest checkouts.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn)
SELECT transaction_id, event_timestamp, store_id, total FROM t
ORDER BY event_timestamp DESC, transaction_id DESC LIMIT 20
