-- Buyers of the flagged lot with the most sales, newest purchase first.
WITH lot AS (
  SELECT b.batch_id FROM batch_lots b LEFT JOIN lot_sales e ON e.batch_id = b.batch_id
  WHERE b.qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL'
  GROUP BY b.batch_id ORDER BY count(e.batch_id) DESC, b.batch_id LIMIT 1)
SELECT e.edge_id, b.batch_id, b.harmful_material_defect, b.item_name, b.unit_price_usd, c.customer_id,
       c.name AS customer_name, c.global_region, c.email, c.phone_number, e.store_id, e.transaction_id,
       e.purchase_timestamp, e.serial_number
FROM batch_lots b JOIN lot_sales e ON e.batch_id = b.batch_id JOIN shoppers c ON c.customer_id = e.target_customer_id
WHERE b.batch_id = (SELECT batch_id FROM lot) AND b.qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL'
ORDER BY e.purchase_timestamp DESC, e.edge_id
