WITH scores AS MATERIALIZED $usable_scores,
per_fraud AS (
    SELECT model_name,
           avg((1 + sign(fraud.score - other.score)) / 2) FILTER (other.tx_fraud = 0) AS beaten,
           avg(other.tx_fraud) FILTER (other.score >= fraud.score) AS fraud_share
    FROM scores fraud JOIN scores other USING (model_name)
    WHERE fraud.tx_fraud = 1
    GROUP BY model_name, fraud.transaction_id
),
sizes AS (
    SELECT model_name, count(*) AS transactions, sum(tx_fraud)::BIGINT AS frauds
    FROM scores
    GROUP BY ALL
)
SELECT model_name, transactions, frauds,
       avg(beaten) AS roc_auc, avg(fraud_share) AS average_precision
FROM sizes LEFT JOIN per_fraud USING (model_name)
GROUP BY ALL
