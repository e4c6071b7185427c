-- Every checkout row, expired when its event date is over 7 days before the newest event date.
SELECT transaction_id, event_timestamp,
       coalesce(CAST(timezone('UTC', event_timestamp) AS DATE)
                < (SELECT CAST(max(timezone('UTC', event_timestamp)) AS DATE) FROM pos_txn) - INTERVAL 7 DAY, false) AS expired
FROM pos_txn
