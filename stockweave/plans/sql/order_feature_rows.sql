-- Feature row of each checkout for the order-anomaly model.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn)
SELECT transaction_id, store_id, cashier_id, upper(trim(customer_loyalty_tier)) AS loyalty_tier,
       CAST(len(items) AS INTEGER) AS line_count,
       CAST(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0) AS BIGINT) AS total_quantity,
       subtotal_amount, discount, tax_amount, total
FROM t
