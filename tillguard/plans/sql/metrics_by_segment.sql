WITH segmented AS (
    SELECT *,
           unnest(['all', 'date', 'weekday', 'hour', 'terminal']) AS segment_kind,
           unnest([
               'all', strftime(tx_datetime, '%Y-%m-%d'), (isodow(tx_datetime) - 1)::VARCHAR,
               hour(tx_datetime)::VARCHAR, coalesce(terminal_id::VARCHAR, 'unknown')
           ]) AS segment
    FROM $usable_scores
),
confusion_counts AS (
    SELECT model_name, segment_kind, segment,
           count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
           count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
           count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
           count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp
    FROM segmented
    GROUP BY ALL
)
SELECT * FROM $quality_ratios
