-- One row per store with its chosen name and city.
WITH dim AS (
  SELECT store_id, store_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY (city IS NULL), store_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST,
               region NULLS FIRST, manager_name NULLS FIRST, overnight_cash_float_usd NULLS FIRST) AS rk
    FROM stores) WHERE rk = 1
)
SELECT * FROM dim
