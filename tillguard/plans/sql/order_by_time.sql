SELECT transaction_id, tx_datetime,
       row_number() OVER (ORDER BY tx_datetime, transaction_id) - 1 AS time_position
FROM tx_history
