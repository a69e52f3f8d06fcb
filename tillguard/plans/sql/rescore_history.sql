WITH model_input AS MATERIALIZED (SELECT *, transaction_id AS row_key FROM $transaction_features)
SELECT transaction_id, tx_date, model_version, fraud_probability,
       is_flagged::INT AS predicted, tx_fraud
FROM $newest_model_scores
