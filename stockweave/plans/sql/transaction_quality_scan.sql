-- Three data-quality rules on all checkout rows.
WITH r AS (
  SELECT 'transaction_id_not_null' AS rule_name, 'completeness' AS rule_dimension, count(*) AS rows_evaluated,
         count(*) FILTER (WHERE transaction_id IS NOT NULL) AS rows_passed FROM pos_txn
  UNION ALL
  SELECT 'total_reconciles', 'accuracy', count(*),
         count(*) FILTER (WHERE abs(total - (subtotal_amount - discount + tax_amount)) <= 0.01) FROM pos_txn
  UNION ALL
  SELECT 'item_count_le_quantity', 'validity', count(*), count(*) FILTER (WHERE item_count <= total_quantity) FROM pos_txn
)
SELECT rule_name, rule_dimension, rows_evaluated, rows_passed,
       round(100.0 * rows_passed / rows_evaluated, 2) AS rows_passed_percent,
       round(100.0 * rows_passed / rows_evaluated, 2) = 100.0 AS rule_passed FROM r
