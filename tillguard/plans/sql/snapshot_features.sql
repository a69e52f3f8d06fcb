-- Each distinct, timed request with the features that the snapshot of the whole history gives it.
WITH requests AS (SELECT DISTINCT * FROM scoring_requests WHERE tx_datetime IS NOT NULL),
codes AS $named_codes,
measures AS $feature_snapshot
SELECT r.request_id,
       CASE WHEN isfinite(r.tx_amount) THEN r.tx_amount ELSE 0 END AS tx_amount,
       coalesce(c.avg_amt_7d, 0) AS cust_avg_amt_7d,
       coalesce(t.avg_amt_7d, 0) AS term_avg_amt_7d,
       coalesce(c.tx_count_7d, 0)::DOUBLE AS cust_tx_count_7d,
       coalesce(c.max_amt_7d, 0) AS cust_max_amt_7d,
       coalesce(c.min_amt_7d, 0) AS cust_min_amt_7d,
       coalesce(t.fraud_count_28d, 0)::DOUBLE AS term_fraud_count_28d,
       (isodow(r.tx_datetime) - 1)::INT AS tx_day_of_week,
       hour(r.tx_datetime)::INT AS tx_hour_of_day,
       coalesce(cc.code, -1) AS customer_id_enc,
       coalesce(tc.code, -1) AS terminal_id_enc
FROM requests r
LEFT JOIN codes cc ON cc.id_text = r.customer_id AND cc.key_kind = 'customer'
LEFT JOIN codes tc ON tc.id_text = r.terminal_id AND tc.key_kind = 'terminal'
LEFT JOIN measures c ON c.key_id = cc.key_id AND c.key_kind = 'customer'
LEFT JOIN measures t ON t.key_id = tc.key_id AND t.key_kind = 'terminal'
