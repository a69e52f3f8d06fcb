WITH curve AS (
    SELECT DISTINCT model_name, score AS cutoff,
           (sum(tx_fraud) OVER at_or_above)::BIGINT AS tp,
           (sum(1 - tx_fraud) OVER at_or_above)::BIGINT AS fp,
           (sum(tx_fraud) OVER (PARTITION BY model_name))::BIGINT AS frauds
    FROM $usable_scores
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, target_pct, cutoff, tp, fp, frauds - tp AS fn,
       tp / (tp + fp) AS "precision", tp / frauds AS recall
FROM curve, (VALUES (50), (80), (90), (95)) AS targets (target_pct)
WHERE frauds > 0 AND 100 * tp >= target_pct * frauds
QUALIFY cutoff = max(cutoff) OVER (PARTITION BY model_name, target_pct)
