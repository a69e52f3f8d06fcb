WITH features AS MATERIALIZED $transaction_features,
model_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_key
    FROM (
        SELECT false AS is_cold, * FROM features
        UNION ALL
        SELECT true, transaction_id, tx_date, f.tx_amount, 0, 0, 0, 0, 0, 0,
               tx_day_of_week, tx_hour_of_day,
               -(customer_id IS NULL)::INT, -(terminal_id IS NULL)::INT, f.tx_fraud
        FROM features f JOIN tx_history USING (transaction_id)
    )
),
scores AS MATERIALIZED $newest_model_scores
SELECT warm.tx_fraud, warm.is_flagged AS full_flagged, cold.is_flagged AS cold_flagged,
       count(*) AS transactions,
       avg(warm.fraud_probability) AS mean_full_probability,
       avg(cold.fraud_probability) AS mean_cold_probability
FROM scores warm JOIN scores cold USING (transaction_id)
WHERE cold.is_cold AND NOT warm.is_cold
GROUP BY ALL
