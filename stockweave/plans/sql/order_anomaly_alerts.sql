-- Alerts for checkouts the order-anomaly model labels 1 with risk at least 0.7.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
sc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model_name
      ORDER BY scored_at DESC NULLS LAST, risk_score DESC NULLS LAST) AS rk FROM txn_scores) WHERE rk = 1
),
anom AS (
  SELECT 'ALT-ANOMALY-' || CAST((epoch_us(t.event_timestamp) // 1000) AS VARCHAR) || '-' || t.transaction_id AS alert_id,
         t.store_id, 'order_anomaly' AS alert_type, 'order_anomaly_model' AS alert_source, t.transaction_id,
         t.cashier_id, CASE WHEN t.subtotal_amount <> 0 THEN t.discount / t.subtotal_amount END AS discount_pct,
         sc.risk_score, t.event_timestamp AS alert_ts
  FROM t JOIN sc ON sc.transaction_id = t.transaction_id AND sc.model_name = 'order_anomaly'
  WHERE sc.predicted_label = '1' AND sc.risk_score >= 0.7
)
SELECT * FROM anom
