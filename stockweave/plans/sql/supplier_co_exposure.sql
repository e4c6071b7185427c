-- Customers exposed through the same high-risk supplier as the most exposed known customer.
WITH ls AS (SELECT e.*, b.supplier_id FROM lot_sales e JOIN batch_lots b ON e.batch_id = b.batch_id
            JOIN suppliers s ON s.supplier_id = b.supplier_id
            WHERE s.risk_score >= 0.75 AND e.target_customer_id IN (SELECT customer_id FROM shoppers)),
cust AS (SELECT target_customer_id AS c FROM ls GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT e1.edge_id AS e1_edge_id, e2.edge_id AS e2_edge_id, e1.supplier_id, e1.batch_id AS b1_batch_id,
       e2.batch_id AS b2_batch_id, e2.target_customer_id AS other_customer_id
FROM ls e1 JOIN ls e2 ON e1.supplier_id = e2.supplier_id
WHERE e1.target_customer_id = (SELECT c FROM cust) AND e2.target_customer_id <> (SELECT c FROM cust)
