-- Checkout rows of the two stores a regional manager may see.
SELECT transaction_id, store_id, total FROM pos_txn WHERE store_id IN ('STORE_0007', 'STORE_0001')
