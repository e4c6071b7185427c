-- Net revenue per store and business date over checkouts with a positive total.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn)
SELECT business_date, store_id,
       CAST(round(sum(CAST(subtotal_amount - discount + tax_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS net_revenue,
       count(*) AS transactions
FROM t WHERE business_date IS NOT NULL AND total > 0
GROUP BY business_date, store_id
