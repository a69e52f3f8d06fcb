WITH winners AS $stream_merge_feed
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud,
       delivered_at::DATE AS batch_date,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM tx_history)
            THEN 'updated' ELSE 'inserted' END AS outcome
FROM winners
UNION ALL
SELECT transaction_id, tx_datetime, customer_id, terminal_id,
       CASE WHEN isfinite(tx_amount) THEN tx_amount END, tx_fraud, batch_date, 'kept'
FROM tx_history ANTI JOIN winners USING (transaction_id)
