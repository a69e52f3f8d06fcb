WITH model_input AS MATERIALIZED (SELECT *, request_id AS row_key FROM $point_in_time_features)
SELECT request_id, fraud_probability, is_flagged, customer_has_history, terminal_has_history
FROM $newest_model_scores
