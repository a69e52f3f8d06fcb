-- Each transaction's score with no feature, and with each feature in turn, set to 0.
WITH variants AS (
    SELECT * FROM unnest([
        'none', 'tx_amount', 'cust_avg_amt_7d', 'term_avg_amt_7d', 'cust_tx_count_7d',
        'cust_max_amt_7d', 'cust_min_amt_7d', 'term_fraud_count_28d', 'tx_day_of_week',
        'tx_hour_of_day', 'customer_id_enc', 'terminal_id_enc'
    ]) WITH ORDINALITY AS listed (feature, place)
),
model_input AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, transaction_id, tx_date, tx_fraud, feature, place,
           if(feature = 'tx_amount', 0, tx_amount) AS tx_amount,
           if(feature = 'cust_avg_amt_7d', 0, cust_avg_amt_7d) AS cust_avg_amt_7d,
           if(feature = 'term_avg_amt_7d', 0, term_avg_amt_7d) AS term_avg_amt_7d,
           if(feature = 'cust_tx_count_7d', 0, cust_tx_count_7d) AS cust_tx_count_7d,
           if(feature = 'cust_max_amt_7d', 0, cust_max_amt_7d) AS cust_max_amt_7d,
           if(feature = 'cust_min_amt_7d', 0, cust_min_amt_7d) AS cust_min_amt_7d,
           if(feature = 'term_fraud_count_28d', 0, term_fraud_count_28d) AS term_fraud_count_28d,
           if(feature = 'tx_day_of_week', 0, tx_day_of_week) AS tx_day_of_week,
           if(feature = 'tx_hour_of_day', 0, tx_hour_of_day) AS tx_hour_of_day,
           if(feature = 'customer_id_enc', 0, customer_id_enc) AS customer_id_enc,
           if(feature = 'terminal_id_enc', 0, terminal_id_enc) AS terminal_id_enc
    FROM $transaction_features, variants
)
SELECT * FROM $newest_model_scores
