WITH confusion_counts AS (
    SELECT model_name, tx_datetime::DATE - days_in::INT AS window_start,
           count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
           count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
           count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
           count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp
    FROM $usable_scores, range(7) AS places (days_in)
    GROUP BY ALL
)
SELECT * FROM $quality_ratios
