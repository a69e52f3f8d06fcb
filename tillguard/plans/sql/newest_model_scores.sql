-- The rows of model_input, told apart by row_key, scored by the greatest model version.
WITH trees AS (
    SELECT * FROM model_trees WHERE model_version = (SELECT max(model_version) FROM model_trees)
),
margins AS (SELECT row_key, sum(leaf_value) AS margin FROM $reached_leaves GROUP BY ALL)
SELECT *,
       (SELECT max(model_version) FROM model_trees) AS model_version,
       1 / (1 + exp(-margin)) AS fraud_probability,
       fraud_probability > 0.5 AS is_flagged
FROM model_input JOIN margins USING (row_key)
