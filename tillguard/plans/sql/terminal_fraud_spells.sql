WITH fraud_times AS (
    SELECT DISTINCT terminal_id, tx_datetime FROM tx_history WHERE tx_fraud = 1
),
starts AS (
    SELECT *, coalesce(
        tx_datetime >= lag(tx_datetime) OVER (PARTITION BY terminal_id ORDER BY tx_datetime)
                       + INTERVAL 28 DAY,
        true
    ) AS is_start
    FROM fraud_times
),
spells AS (
    SELECT terminal_id, min(tx_datetime) AS first_fraud_at, max(tx_datetime) AS last_fraud_at
    FROM (
        SELECT *, sum(is_start::INT) OVER (PARTITION BY terminal_id ORDER BY tx_datetime) AS spell
        FROM starts
    )
    GROUP BY terminal_id, spell
)
SELECT terminal_id, first_fraud_at, last_fraud_at,
       count(*) FILTER (tx_fraud = 1) AS frauds,
       coalesce(sum(tx_amount) FILTER (tx_fraud = 1 AND isfinite(tx_amount)), 0) AS fraud_amount,
       count(*) AS transactions,
       count(DISTINCT customer_id) AS exposed_customers
FROM spells JOIN tx_history USING (terminal_id)
WHERE tx_datetime BETWEEN first_fraud_at AND last_fraud_at
GROUP BY ALL
