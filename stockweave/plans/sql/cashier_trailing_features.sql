-- Each checkout with its cashier's trailing-hour activity.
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
)
SELECT transaction_id, store_id, cashier_id, event_timestamp, txn_count, promo_count, promo_rate, manual_override_count, total_discount_usd, avg_discount_pct FROM feat
