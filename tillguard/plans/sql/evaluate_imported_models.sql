WITH model_input AS MATERIALIZED (SELECT *, transaction_id AS row_key FROM $transaction_features),
trees AS (SELECT * FROM model_trees),
verdicts AS (
    SELECT row_key, model_version, 1 / (1 + exp(-sum(leaves.leaf_value))) > 0.5 AS is_flagged
    FROM $reached_leaves leaves JOIN trees USING (tree_id)
    GROUP BY ALL
),
confusion_counts AS (
    SELECT model_version,
           count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
           count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
           count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
           count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp
    FROM verdicts JOIN model_input USING (row_key)
    GROUP BY ALL
)
SELECT * FROM $quality_ratios
