-- Share of alerts that are cashier-abuse alerts per store.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
f0 AS (
  SELECT transaction_id, store_id, cashier_id, event_timestamp, discount, subtotal_amount, manual_discount_flag,
         count(*) OVER w AS txn_count,
         count(*) FILTER (WHERE discount > 0) OVER w AS promo_count,
         count(*) FILTER (WHERE manual_discount_flag) OVER w AS manual_override_count,
         sum(CAST(discount AS DECIMAL(28,6))) OVER w AS sd,
         sum(CAST(subtotal_amount AS DECIMAL(28,6))) OVER w AS ss
  FROM t WHERE cashier_id IS NOT NULL
  WINDOW w AS (PARTITION BY store_id, cashier_id ORDER BY epoch_us(event_timestamp)
               RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
),
feat AS (
  SELECT transaction_id, store_id, cashier_id, event_timestamp, CAST(txn_count AS BIGINT) AS txn_count,
         CAST(promo_count AS BIGINT) AS promo_count, round(promo_count / txn_count, 2) AS promo_rate,
         CAST(manual_override_count AS BIGINT) AS manual_override_count,
         CAST(round(sd, 2) AS DOUBLE) AS total_discount_usd,
         round(CASE WHEN ss <> 0 THEN 100.0 * CAST(sd AS DOUBLE) / CAST(ss AS DOUBLE) END, 2) AS avg_discount_pct,
         discount, subtotal_amount
  FROM f0
),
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
),
routed AS (
  SELECT f.*, sc.risk_score, sc.predicted_label,
         CASE WHEN sc.risk_score IS NULL THEN 'FLAG_UNSCORED_PENDING_AUDIT'
              WHEN sc.risk_score >= 0.7 THEN 'review' ELSE 'clear' END AS audit_status,
         coalesce(sc.predicted_label = '1' AND sc.risk_score >= 0.7, false) AS is_alert
  FROM feat f LEFT JOIN sc ON sc.transaction_id = f.transaction_id AND sc.model_name = 'cashier_abuse'
),
routed2 AS (
  SELECT *, CASE WHEN is_alert THEN 'ALT-ABUSE-' || CAST((epoch_us(event_timestamp) // 1000) AS VARCHAR) || '-' || transaction_id END AS alert_id
  FROM routed
),
alerts AS (
  SELECT * FROM anom
  UNION ALL
  SELECT alert_id, store_id, 'cashier_promo_abuse', 'cashier_abuse_model', transaction_id, cashier_id,
         CASE WHEN subtotal_amount <> 0 THEN discount / subtotal_amount END, risk_score, event_timestamp
  FROM routed2 WHERE is_alert
)
SELECT store_id AS group_value, count(*) AS alerts, count(*) FILTER (WHERE alert_type = 'cashier_promo_abuse') AS abuse_alerts, count(*) FILTER (WHERE alert_type = 'cashier_promo_abuse') / count(*) AS override_rate FROM alerts GROUP BY store_id
