-- Units of each recalled lot that every store still holds.
WITH moves AS (
  SELECT source_batch_id AS batch_id, target_store_id AS store_id, quantity_shipped AS received, 0 AS sent FROM lot_shipments
  UNION ALL
  SELECT source_batch_id, source_store_id, 0, quantity_shipped FROM lot_shipments WHERE source_store_id IS NOT NULL
),
held AS (SELECT batch_id, store_id, sum(received) AS received, sum(sent) AS sent FROM moves GROUP BY ALL),
sold AS (SELECT batch_id, store_id, count(DISTINCT serial_number) AS sold FROM lot_sales GROUP BY ALL),
both_sides AS (
  SELECT coalesce(h.batch_id, s.batch_id) AS batch_id, coalesce(h.store_id, s.store_id) AS store_id,
         coalesce(received, 0) AS received, coalesce(sent, 0) AS sent, coalesce(sold, 0) AS sold
  FROM held h FULL JOIN sold s ON h.batch_id = s.batch_id AND h.store_id = s.store_id
)
SELECT b.batch_id, b.store_id, l.item_id, l.item_name, CAST(received AS BIGINT) AS received_units,
       CAST(sent AS BIGINT) AS sent_units, CAST(sold AS BIGINT) AS sold_units,
       CAST(greatest(received - sent - sold, 0) AS BIGINT) AS units_to_pull,
       CAST(greatest(sent + sold - received, 0) AS BIGINT) AS missing_units
FROM both_sides b JOIN batch_lots l ON l.batch_id = b.batch_id
WHERE l.qa_inspection_status = 'FLAGGED_HARMFUL_MATERIAL' OR l.recall_status LIKE '%RECALL%'
