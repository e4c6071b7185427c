-- Observed share of units per UTC hour against the assumed demand curve.
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txn),
l AS (SELECT hour(timezone('UTC', event_timestamp)) AS hour, unnest(items) AS ln FROM t),
u AS (SELECT hour, sum(ln.quantity) AS units FROM l WHERE ln.quantity > 0 GROUP BY hour),
m AS (SELECT CAST(range AS INTEGER) AS hour,
             ((1.85 * pow(cos((range - 17.0) * pi() / 12.0), 4) + 0.15) / 0.84375) / 24.0 AS model_share FROM range(24)),
tot AS (SELECT sum(units) AS a FROM u)
SELECT m.hour, CAST(coalesce(u.units, 0) AS BIGINT) AS units, coalesce(u.units, 0) / tot.a AS observed_share,
       m.model_share, (coalesce(u.units, 0) / tot.a) / m.model_share AS ratio
FROM m LEFT JOIN u ON u.hour = m.hour CROSS JOIN tot ORDER BY m.hour
