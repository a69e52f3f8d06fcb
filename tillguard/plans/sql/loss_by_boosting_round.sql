WITH model_input AS MATERIALIZED (SELECT *, transaction_id AS row_key FROM $transaction_features),
trees AS (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY tree_index, tree_id) AS place
    FROM model_trees
),
margins AS (
    SELECT row_key, model_version, place::INT AS trees_used,
           sum(leaves.leaf_value) OVER (PARTITION BY row_key, model_version ORDER BY place)
               AS margin,
           margin > 0 AS is_flagged
    FROM $reached_leaves leaves JOIN trees USING (tree_id)
)
SELECT model_version, trees_used,
       avg(ln(1 + exp(CASE tx_fraud WHEN 1 THEN -margin ELSE margin END))) AS log_loss,
       count(*) FILTER (tx_fraud = 0 AND NOT is_flagged) AS tn,
       count(*) FILTER (tx_fraud = 0 AND is_flagged) AS fp,
       count(*) FILTER (tx_fraud = 1 AND NOT is_flagged) AS fn,
       count(*) FILTER (tx_fraud = 1 AND is_flagged) AS tp
FROM margins JOIN model_input USING (row_key)
GROUP BY ALL
