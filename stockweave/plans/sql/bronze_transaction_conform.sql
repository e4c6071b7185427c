-- One typed row per transaction of the raw checkout feed.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _ingested_at DESC NULLS LAST, _msk_message_id DESC NULLS LAST,
             total_amount_usd DESC NULLS LAST, store_id DESC NULLS LAST,
             event_timestamp DESC NULLS LAST, business_date DESC NULLS LAST,
             items DESC NULLS LAST) AS rk
  FROM pos_bronze
), kept AS (
  SELECT transaction_id, store_id, total_amount_usd, items,
         coalesce(try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S'),
                  timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ))) AS event_ts,
         business_date AS raw_date
  FROM ranked WHERE rk = 1 AND transaction_id IS NOT NULL AND store_id IS NOT NULL
)
SELECT transaction_id, store_id, event_ts,
       coalesce(CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE), CAST(event_ts AS DATE)) AS business_date,
       total_amount_usd,
       coalesce(CASE WHEN json_valid(items) THEN try(from_json(items,
         '[{"line_seq":"INTEGER","item_id":"VARCHAR","item_name":"VARCHAR","category":"VARCHAR","quantity":"INTEGER","unit_price":"DOUBLE","unit_price_usd":"DOUBLE","total_item_price":"DOUBLE","item_discount":"DOUBLE","item_net_amount":"DOUBLE"}]')) END,
         []) AS lines
FROM kept
