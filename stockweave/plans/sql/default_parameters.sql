WITH alerts AS (
  SELECT max(t.event_timestamp) AS newest
  FROM pos_txn t
  JOIN (SELECT transaction_id, model_name, arg_max(struct_pack(risk := risk_score, label := predicted_label),
                 struct_pack(at := scored_at, risk := coalesce(risk_score, -1))) AS s
        FROM txn_scores GROUP BY ALL) s USING (transaction_id)
  WHERE s.s.label = '1' AND s.s.risk >= 0.7 AND (s.model_name = 'order_anomaly' OR t.cashier_id IS NOT NULL)),
cashier AS (
  SELECT store_id, cashier_id FROM pos_txn WHERE cashier_id IS NOT NULL GROUP BY ALL
  ORDER BY count(DISTINCT transaction_id) DESC, store_id, cashier_id LIMIT 1)
SELECT 'date' AS parameter, (SELECT strftime(max(business_date), '%Y-%m-%d') FROM pos_txn) AS value
UNION ALL SELECT 'as_of', (SELECT strftime(max(event_timestamp), '%Y-%m-%dT%H:%M:%S.%fZ') FROM pos_txn)
UNION ALL SELECT 'warranty_as_of', (SELECT strftime(max(business_date) + INTERVAL 12 MONTH, '%Y-%m-%d') FROM pos_txn)
UNION ALL SELECT 'flagged_as_of', (SELECT strftime(newest, '%Y-%m-%dT%H:%M:%S.%fZ') FROM alerts)
UNION ALL SELECT 'store_id', (SELECT store_id FROM pos_txn GROUP BY 1 ORDER BY count(DISTINCT transaction_id) DESC, store_id LIMIT 1)
UNION ALL SELECT 'cashier_store_id', (SELECT store_id FROM cashier)
UNION ALL SELECT 'cashier_id', (SELECT cashier_id FROM cashier)
UNION ALL SELECT 'prefix', (SELECT store_id || '#' || cashier_id || '#' FROM cashier)
UNION ALL SELECT 'batch_id', (
  SELECT batch_id FROM lot_sales JOIN batch_lots USING (batch_id) WHERE qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL'
  GROUP BY 1 ORDER BY count(*) DESC, batch_id LIMIT 1)
UNION ALL SELECT 'customer_id', (
  SELECT target_customer_id FROM lot_sales JOIN batch_lots USING (batch_id) JOIN suppliers s USING (supplier_id)
  WHERE s.risk_score >= 0.75 AND target_customer_id IN (SELECT customer_id FROM shoppers)
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
