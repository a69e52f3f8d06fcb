-- One row per transaction and feature.
UNPIVOT (
    SELECT tx_date, tx_fraud, COLUMNS(* EXCLUDE (transaction_id, tx_date, tx_fraud))::DOUBLE
    FROM $transaction_features
)
ON COLUMNS(* EXCLUDE (tx_date, tx_fraud)) INTO NAME feature VALUE feature_value
