SELECT DISTINCT report_id, transaction_id, customer_id, terminal_id, tx_datetime,
       reported_at, verdict
FROM fraud_reports JOIN tx_history USING (transaction_id)
WHERE reported_at >= tx_datetime AND reported_at < tx_datetime + INTERVAL 28 DAY
