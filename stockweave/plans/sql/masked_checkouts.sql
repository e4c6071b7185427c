-- Checkouts with names hashed, ids and cards masked, amounts raw.
SELECT transaction_id,
       CASE WHEN length(customer_id) <= 4 THEN sha256(customer_id) ELSE 'XXXXX' || right(customer_id, 4) END AS customer_id,
       sha256(customer_name) AS customer_name,
       'XXXX-XXXX-XXXX-' || right(card_number, 4) AS card_number,
       store_id, total
FROM pos_txn
