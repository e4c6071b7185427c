-- The 12-column stock ledger, computed slot by slot.
WITH txn AS (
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
), dates AS (
  SELECT DISTINCT business_date FROM txn WHERE business_date IS NOT NULL
), revenue AS (
  SELECT business_date, store_id,
         CAST(round(sum(CAST(coalesce(total_amount_usd, 0) AS DECIMAL(28,6))), 2) AS DOUBLE) AS rev
  FROM txn WHERE business_date IS NOT NULL GROUP BY 1, 2
), lines AS (
  SELECT business_date, store_id, unnest(lines) AS ln FROM txn WHERE business_date IS NOT NULL
), units AS (
  SELECT business_date, store_id, ln.item_id AS item_id,
         greatest(coalesce(sum(ln.quantity), 0), 0) AS units
  FROM lines WHERE ln.item_id IS NOT NULL GROUP BY 1, 2, 3
), dim AS (
  SELECT store_id, store_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY (city IS NULL), store_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
               region NULLS FIRST, manager_name NULLS FIRST, overnight_cash_float_usd NULLS FIRST) AS rk
    FROM stores) WHERE rk = 1
), stock AS (
  SELECT * FROM (
    SELECT store_id, item_id, unit_price_usd, opening_qty, shelf_qty, backroom_qty,
           row_number() OVER (PARTITION BY store_id, item_id
             ORDER BY shelf_qty DESC NULLS LAST, backroom_qty DESC NULLS LAST,
                      opening_qty DESC NULLS LAST, unit_price_usd DESC NULLS LAST) AS rk
    FROM store_stock) WHERE rk = 1
), pos AS (
  SELECT d.business_date, s.store_id, dim.store_name, dim.city, s.item_id, s.unit_price_usd,
         s.opening_qty, s.shelf_qty, s.backroom_qty,
         coalesce(r.rev, 0.0) AS intraday_gross_revenue_usd,
         CAST(coalesce(s.shelf_qty, 0) + coalesce(s.backroom_qty, 0) AS DOUBLE) AS on_hand,
         CAST(coalesce(u.units, 0) AS DOUBLE) AS daily_units,
         strftime(d.business_date, '%Y-%m-%d') || '~' || s.store_id || '~' || s.item_id AS pos_key
  FROM stock s JOIN dim ON s.store_id = dim.store_id CROSS JOIN dates d
  LEFT JOIN revenue r ON r.business_date = d.business_date AND r.store_id = s.store_id
  LEFT JOIN units u ON u.business_date = d.business_date AND u.store_id = s.store_id AND u.item_id = s.item_id
), slots AS (
  SELECT CAST(range AS INTEGER) AS slot, CAST((range // 12) % 24 AS INTEGER) AS hour FROM range(288)
), curve AS (
  SELECT p.*, sl.slot, sl.hour,
         p.daily_units * ((1.85 * pow(cos((sl.hour - 17.0) * pi() / 12.0), 4) + 0.15) / 0.84375) / 288.0 AS slot_demand
  FROM pos p CROSS JOIN slots sl
), depl AS (
  SELECT *, greatest(0.0, on_hand - sum(slot_demand) OVER (PARTITION BY pos_key ORDER BY slot
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS projected_stock
  FROM curve
), depl2 AS (
  SELECT *, projected_stock <= 3.0 + 1e-9 AS is_out FROM depl
), collapsed AS (
  SELECT business_date, store_id, item_id, any_value(store_name) AS store_name, any_value(city) AS city,
         any_value(unit_price_usd) AS unit_price_usd, any_value(opening_qty) AS opening_qty,
         any_value(shelf_qty) AS shelf_qty, any_value(backroom_qty) AS backroom_qty,
         any_value(intraday_gross_revenue_usd) AS intraday_gross_revenue_usd,
         any_value(on_hand) AS on_hand, any_value(daily_units) AS daily_units,
         min(CASE WHEN is_out THEN slot END) AS out_slot
  FROM depl2 GROUP BY business_date, store_id, item_id
), led AS (
  SELECT business_date, store_id, store_name, city, item_id, unit_price_usd, opening_qty, shelf_qty,
         backroom_qty, intraday_gross_revenue_usd,
         round(coalesce(out_slot / 12.0, CASE WHEN daily_units > 0 THEN on_hand / (daily_units / 24.0) END), 1)
           AS est_cover_hours_remaining
  FROM collapsed
), ledger AS (
  SELECT *, CASE WHEN est_cover_hours_remaining <= 6.0 THEN 'CRITICAL BURN SPIKE - STOCKOUT RISK'
                 WHEN est_cover_hours_remaining <= 12.0 THEN 'MONITOR VELOCITY'
                 ELSE 'RECONCILED NORMAL HEALTH' END AS reconciliation_status
  FROM led
)
SELECT * FROM ledger
