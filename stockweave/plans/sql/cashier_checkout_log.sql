-- The busiest cashier's ten earliest checkouts.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
c AS (SELECT cashier_id FROM t WHERE cashier_id IS NOT NULL GROUP BY cashier_id
      ORDER BY count(*) DESC, cashier_id LIMIT 1)
SELECT transaction_id, event_timestamp, store_id, pos_terminal_id, cashier_id, payment_method, total
FROM t WHERE cashier_id = (SELECT cashier_id FROM c)
ORDER BY event_timestamp, transaction_id LIMIT 10
