WITH model_input AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_key FROM $cold_start_features
)
SELECT request_id, model_version, fraud_probability, is_flagged FROM $newest_model_scores
