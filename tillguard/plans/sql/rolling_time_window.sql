WITH payments AS (SELECT * FROM $keyed_payments WHERE key_kind = 'terminal'),
windows AS (
    SELECT own.transaction_id,
           count(earlier.amount) AS amount_count, sum(earlier.amount) AS amount_sum,
           avg(earlier.amount) AS amount_mean,
           min(earlier.amount) AS amount_min, max(earlier.amount) AS amount_max
    FROM payments own
    JOIN payments earlier USING (key_id)
    WHERE earlier.place <= own.place AND earlier.tx_datetime > own.tx_datetime - INTERVAL 28 DAY
    GROUP BY ALL
)
SELECT transaction_id, terminal_id, amount_count, amount_sum, amount_mean, amount_min, amount_max
FROM tx_history LEFT JOIN windows USING (transaction_id)
