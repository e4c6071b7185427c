-- Raw feed rows unchanged with their UTC ingest day.
SELECT transaction_id, _msk_message_id, _ingested_at, items, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_day
FROM pos_bronze
