SELECT model_name, actual, predicted,
       count(*) FILTER (tx_fraud = actual AND is_flagged::INT = predicted) AS transactions,
       coalesce(sum(tx_amount) FILTER (
           tx_fraud = actual AND is_flagged::INT = predicted AND isfinite(tx_amount)
       ), 0) AS total_amount
FROM $usable_scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
GROUP BY ALL
