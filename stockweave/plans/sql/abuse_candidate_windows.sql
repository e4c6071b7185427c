-- Sliding windows with more than 5 overrides or more than 500 of discount.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
m AS (
  SELECT store_id, cashier_id, CAST(floor(epoch(event_timestamp) / 60) AS BIGINT) AS minute,
         count(*) AS n, count(*) FILTER (WHERE manual_discount_flag) AS ovr, sum(CAST(discount AS DECIMAL(28,6))) AS disc
  FROM t WHERE cashier_id IS NOT NULL GROUP BY 1, 2, 3
),
f AS (SELECT store_id, cashier_id, unnest(range(minute - 59, minute + 1)) AS start_min, n, ovr, disc FROM m),
win AS (
  SELECT store_id, cashier_id, make_timestamp(start_min * 60 * 1000000) AS window_start,
         make_timestamp((start_min + 60) * 60 * 1000000) AS window_end,
         CAST(sum(n) AS BIGINT) AS txn_count, CAST(sum(ovr) AS BIGINT) AS override_count,
         CAST(sum(disc) AS DOUBLE) AS discount_total
  FROM f GROUP BY store_id, cashier_id, start_min
)
SELECT store_id, cashier_id, window_start, override_count, discount_total FROM win WHERE override_count > 5 OR discount_total > 500.0
