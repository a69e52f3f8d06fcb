WITH verdicts AS (
    SELECT model_name, tx_fraud, pct::INT AS threshold_pct, score > pct::DOUBLE / 100 AS is_flagged
    FROM $usable_scores, range(101) AS thresholds (pct)
),
confusion_counts AS (
    SELECT model_name, threshold_pct,
           count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
           count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
           count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
           count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp
    FROM verdicts
    GROUP BY ALL
)
SELECT * FROM $quality_ratios
