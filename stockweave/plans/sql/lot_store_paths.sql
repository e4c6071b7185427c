-- Shipment paths of one to three hops from each lot through stores.
WITH f AS (SELECT source_batch_id AS batch_id, edge_id, target_store_id AS store_id FROM lot_shipments WHERE source_store_id IS NULL),
t AS (SELECT source_batch_id AS batch_id, edge_id, source_store_id AS src, target_store_id AS dst FROM lot_shipments WHERE source_store_id IS NOT NULL),
p1 AS (SELECT batch_id, [edge_id] AS edge_ids, [store_id] AS store_ids, store_id AS end_store_id FROM f),
p2 AS (SELECT p.batch_id, list_append(p.edge_ids, t.edge_id) AS edge_ids, list_append(p.store_ids, t.dst) AS store_ids, t.dst AS end_store_id
       FROM p1 p JOIN t ON p.batch_id = t.batch_id AND p.end_store_id = t.src WHERE NOT list_contains(p.edge_ids, t.edge_id)),
p3 AS (SELECT p.batch_id, list_append(p.edge_ids, t.edge_id) AS edge_ids, list_append(p.store_ids, t.dst) AS store_ids, t.dst AS end_store_id
       FROM p2 p JOIN t ON p.batch_id = t.batch_id AND p.end_store_id = t.src WHERE NOT list_contains(p.edge_ids, t.edge_id)),
a AS (SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3)
SELECT batch_id, CAST(len(edge_ids) AS INTEGER) AS hops, edge_ids, store_ids, end_store_id FROM a
