WITH payments AS MATERIALIZED $keyed_payments,
codes AS $training_codes,
histories AS (
    SELECT own.transaction_id, own.key_kind, earlier.is_fraud,
           CASE WHEN earlier.tx_datetime > own.previous_at - INTERVAL 7 DAY
                THEN earlier.amount END AS amount
    FROM payments own
    JOIN payments earlier USING (key_kind, key_id)
    WHERE earlier.place < own.place AND earlier.tx_datetime > own.previous_at - INTERVAL 28 DAY
),
measures AS MATERIALIZED (
    SELECT transaction_id, key_kind,
           count(amount) AS tx_count_7d, avg(amount) AS avg_amt_7d,
           max(amount) AS max_amt_7d, min(amount) AS min_amt_7d,
           count(*) FILTER (is_fraud) AS fraud_count_28d
    FROM histories
    GROUP BY ALL
)
SELECT h.transaction_id,
       h.tx_datetime::DATE AS tx_date,
       CASE WHEN isfinite(h.tx_amount) THEN h.tx_amount ELSE 0 END AS tx_amount,
       coalesce(c.avg_amt_7d, 0) AS cust_avg_amt_7d,
       coalesce(t.avg_amt_7d, 0) AS term_avg_amt_7d,
       coalesce(c.tx_count_7d, 0)::DOUBLE AS cust_tx_count_7d,
       coalesce(c.max_amt_7d, 0) AS cust_max_amt_7d,
       coalesce(c.min_amt_7d, 0) AS cust_min_amt_7d,
       coalesce(t.fraud_count_28d, 0)::DOUBLE AS term_fraud_count_28d,
       (isodow(h.tx_datetime) - 1)::INT AS tx_day_of_week,
       hour(h.tx_datetime)::INT AS tx_hour_of_day,
       cc.code AS customer_id_enc,
       tc.code AS terminal_id_enc,
       coalesce(h.tx_fraud = 1, false)::INT AS tx_fraud
FROM tx_history h
LEFT JOIN measures c ON c.transaction_id = h.transaction_id AND c.key_kind = 'customer'
LEFT JOIN measures t ON t.transaction_id = h.transaction_id AND t.key_kind = 'terminal'
JOIN codes cc ON cc.key_id = coalesce(h.customer_id, 0) AND cc.key_kind = 'customer'
JOIN codes tc ON tc.key_id = coalesce(h.terminal_id, 0) AND tc.key_kind = 'terminal'
