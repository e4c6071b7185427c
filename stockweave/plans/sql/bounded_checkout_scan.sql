-- Checkout rows in the 30 days up to the newest checkout.
SELECT transaction_id, event_timestamp, store_id, total FROM pos_txn
WHERE event_timestamp >= (SELECT max(event_timestamp) FROM pos_txn) - INTERVAL 30 DAY
  AND event_timestamp <= (SELECT max(event_timestamp) FROM pos_txn)
