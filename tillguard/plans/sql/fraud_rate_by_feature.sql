WITH counted AS (
    SELECT tx_fraud,
           if(feature = 'tx_amount', 'amount_over_220', feature) AS counted_feature,
           if(feature = 'tx_amount', (feature_value > 220)::INT, feature_value)::BIGINT
               AS counted_value
    FROM $feature_values
    WHERE feature IN (
        'tx_day_of_week', 'tx_hour_of_day', 'cust_tx_count_7d', 'term_fraud_count_28d', 'tx_amount'
    )
)
SELECT counted_feature AS feature, counted_value AS feature_value,
       count(*) AS transactions, sum(tx_fraud)::BIGINT AS frauds, avg(tx_fraud) AS fraud_rate
FROM counted
GROUP BY ALL
