-- Net revenue per store and payment method on the newest business date.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn)
SELECT store_id, payment_method, count(*) AS transactions,
       CAST(round(sum(CAST(subtotal_amount - discount + tax_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS net_revenue,
       CAST(sum(total_quantity) AS BIGINT) AS units
FROM t WHERE business_date = (SELECT max(business_date) FROM pos_txn)
GROUP BY store_id, payment_method
