-- Row counts of the supply-chain graph tables.
SELECT 'suppliers' AS table_name, count(*) AS row_count FROM suppliers
UNION ALL SELECT 'batch_lots', count(*) FROM batch_lots
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'lot_shipments', count(*) FROM lot_shipments
UNION ALL SELECT 'lot_sales', count(*) FROM lot_sales
