-- Each distinct, timed request with its features as of its own time, and whether it had a history.
WITH requests AS (SELECT DISTINCT * FROM scoring_requests WHERE tx_datetime IS NOT NULL),
codes AS MATERIALIZED $named_codes,
asked AS MATERIALIZED (
    SELECT request_id, asked_at, key_kind, key_id
    FROM (
        SELECT request_id, tx_datetime AS asked_at,
               unnest(['customer', 'terminal']) AS key_kind,
               unnest([customer_id, terminal_id]) AS id_text
        FROM requests
    ) JOIN codes USING (key_kind, id_text)
),
payments AS MATERIALIZED $keyed_payments,
earlier AS (
    SELECT request_id, key_kind, tx_datetime, amount, is_fraud,
           max(tx_datetime) OVER (PARTITION BY request_id, key_kind) AS latest
    FROM asked JOIN payments USING (key_kind, key_id)
    WHERE tx_datetime < asked_at
),
measures AS MATERIALIZED (
    SELECT request_id, key_kind,
           count(weekly) AS tx_count_7d, avg(weekly) AS avg_amt_7d,
           max(weekly) AS max_amt_7d, min(weekly) AS min_amt_7d,
           count(*) FILTER (is_fraud) AS fraud_count_28d
    FROM (
        SELECT *, CASE WHEN tx_datetime > latest - INTERVAL 7 DAY THEN amount END AS weekly
        FROM earlier
        WHERE tx_datetime > latest - INTERVAL 28 DAY
    )
    GROUP BY ALL
)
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
       coalesce(tc.code, -1) AS terminal_id_enc,
       c.request_id IS NOT NULL AS customer_has_history,
       t.request_id IS NOT NULL AS terminal_has_history
FROM requests r
LEFT JOIN codes cc ON cc.id_text = r.customer_id AND cc.key_kind = 'customer'
LEFT JOIN codes tc ON tc.id_text = r.terminal_id AND tc.key_kind = 'terminal'
LEFT JOIN measures c ON c.request_id = r.request_id AND c.key_kind = 'customer'
LEFT JOIN measures t ON t.request_id = r.request_id AND t.key_kind = 'terminal'
