-- Every store each lot reached through shipments and transfers, with the fewest hops.
WITH RECURSIVE r(batch_id, store_id, hops) AS (
  SELECT source_batch_id, target_store_id, 1 FROM lot_shipments WHERE source_store_id IS NULL
  UNION
  SELECT r.batch_id, s.target_store_id, r.hops + 1
  FROM r JOIN lot_shipments s ON s.source_batch_id = r.batch_id AND s.source_store_id = r.store_id
  WHERE r.hops < (SELECT count(DISTINCT target_store_id) FROM lot_shipments) + 1
)
SELECT batch_id, store_id, CAST(min(hops) AS INTEGER) AS min_hops FROM r GROUP BY batch_id, store_id
