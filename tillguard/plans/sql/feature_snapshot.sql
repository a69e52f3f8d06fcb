WITH dated AS (
    SELECT *, max(tx_datetime) OVER (PARTITION BY key_kind, key_id) AS last_tx_datetime
    FROM $keyed_payments
),
recent AS (
    SELECT *, CASE WHEN tx_datetime > last_tx_datetime - INTERVAL 7 DAY THEN amount END AS weekly
    FROM dated
    WHERE tx_datetime > last_tx_datetime - INTERVAL 28 DAY
)
SELECT key_kind, key_id, last_tx_datetime,
       count(weekly) AS tx_count_7d,
       coalesce(avg(weekly), 0) AS avg_amt_7d,
       coalesce(max(weekly), 0) AS max_amt_7d,
       coalesce(min(weekly), 0) AS min_amt_7d,
       count(*) FILTER (is_fraud) AS fraud_count_28d
FROM recent
GROUP BY ALL
