SELECT model_name,
       (SELECT count(*) FROM range(1, 10) AS edges (k) WHERE k::DOUBLE / 10 <= score)::INT AS band,
       count(*) AS transactions, sum(tx_fraud)::BIGINT AS frauds, avg(tx_fraud) AS fraud_rate,
       avg(score) AS mean_score, avg((score - tx_fraud) ** 2) AS brier_score
FROM $usable_scores
GROUP BY model_name, band
