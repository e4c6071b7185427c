-- Platinum and gold buyers of contaminated or recalled lots from suppliers with risk at least 0.75.
SELECT e.edge_id, c.customer_id, c.name AS customer_name, c.loyalty_tier, c.email, c.phone_number,
       b.batch_id, b.item_name, b.harmful_material_defect, e.serial_number, e.transaction_id,
       s.supplier_id, s.risk_score AS supplier_risk_score
FROM lot_sales e JOIN batch_lots b ON e.batch_id = b.batch_id
JOIN suppliers s ON b.supplier_id = s.supplier_id
JOIN shoppers c ON c.customer_id = e.target_customer_id
WHERE s.risk_score >= 0.75 AND c.loyalty_tier IN ('PLATINUM', 'GOLD')
  AND (b.qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL' OR contains(b.recall_status, 'RECALL')
       OR e.exposure_flag = 'CONTAMINATED_HARMFUL')
