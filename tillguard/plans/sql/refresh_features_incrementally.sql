WITH merged AS MATERIALIZED $merge_feed_into_history
SELECT transaction_id, merged.tx_datetime, features.* EXCLUDE (transaction_id)
FROM merged JOIN (
    WITH tx_history AS (SELECT * FROM merged)
    SELECT * FROM $stream_history_features
) features USING (transaction_id)
