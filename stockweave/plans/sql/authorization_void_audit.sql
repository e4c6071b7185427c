-- Card payments: captured ones proceed to receipt, others are voided.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn)
SELECT transaction_id, store_id, auth_status,
       CASE WHEN auth_status = 'CAPTURED' THEN 'RECEIPT' ELSE 'VOID' END AS action
FROM t WHERE payment_method <> 'CASH'
