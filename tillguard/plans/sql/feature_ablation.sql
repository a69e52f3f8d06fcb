WITH confusion_counts AS (
    SELECT feature,
           count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
           count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
           count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
           count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp,
           avg(ln(1 + exp(CASE tx_fraud WHEN 1 THEN -margin ELSE margin END))) AS log_loss
    FROM $ablated_scores
    GROUP BY ALL
)
SELECT * EXCLUDE (log_loss), log_loss FROM $quality_ratios
