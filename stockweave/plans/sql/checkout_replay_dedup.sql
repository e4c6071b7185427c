-- Gold checkouts with replays removed, all columns kept.
SELECT DISTINCT ON (store_id, transaction_id) * FROM pos_txn
