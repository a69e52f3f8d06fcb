SELECT request_id,
       CASE WHEN isfinite(tx_amount) THEN tx_amount ELSE 0 END AS tx_amount,
       0::DOUBLE AS cust_avg_amt_7d, 0::DOUBLE AS term_avg_amt_7d, 0::DOUBLE AS cust_tx_count_7d,
       0::DOUBLE AS cust_max_amt_7d, 0::DOUBLE AS cust_min_amt_7d,
       0::DOUBLE AS term_fraud_count_28d,
       (isodow(tx_datetime) - 1)::INT AS tx_day_of_week,
       hour(tx_datetime)::INT AS tx_hour_of_day,
       -(customer_id IS NULL)::BIGINT AS customer_id_enc,
       -(terminal_id IS NULL)::BIGINT AS terminal_id_enc
FROM scoring_requests
WHERE tx_datetime IS NOT NULL
