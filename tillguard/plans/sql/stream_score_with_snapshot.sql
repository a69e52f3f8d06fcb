WITH model_input AS MATERIALIZED (SELECT *, request_id AS row_key FROM $snapshot_features)
SELECT request_id, fraud_probability, is_flagged FROM $newest_model_scores
