-- Sales under active recall of the quarantined lot with the most sales.
WITH dim AS (
  SELECT store_id, store_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY (city IS NULL), store_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
               region NULLS FIRST, manager_name NULLS FIRST, overnight_cash_float_usd NULLS FIRST) AS rk
    FROM stores) WHERE rk = 1
),
v AS (
  SELECT e.edge_id, b.batch_id, s.supplier_id, s.risk_score,
         CASE WHEN s.risk_score >= 0.75 THEN 'CRITICAL_HIGH_RISK' WHEN s.risk_score >= 0.30 THEN 'MODERATE_RISK' ELSE 'LOW_RISK' END AS risk_class,
         (b.qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL' OR contains(b.recall_status, 'RECALL')
          OR e.exposure_flag IN ('TRUE', 'CONTAMINATED_HARMFUL')) AS is_active_recall,
         e.store_id, dim.store_name, dim.city, e.target_customer_id, e.serial_number, c.loyalty_tier AS customer_loyalty_tier
  FROM lot_sales e JOIN batch_lots b ON e.batch_id = b.batch_id JOIN suppliers s ON b.supplier_id = s.supplier_id
  JOIN shoppers c ON c.customer_id = e.target_customer_id LEFT JOIN dim ON dim.store_id = e.store_id
)
, q AS (SELECT DISTINCT batch_id FROM v WHERE risk_class = 'CRITICAL_HIGH_RISK' AND is_active_recall),
lot AS (SELECT batch_id FROM v WHERE batch_id IN (SELECT batch_id FROM q) GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)
SELECT batch_id, edge_id, store_id, store_name, city, target_customer_id, serial_number, risk_class
FROM v WHERE batch_id = (SELECT batch_id FROM lot) AND is_active_recall ORDER BY store_id, edge_id
