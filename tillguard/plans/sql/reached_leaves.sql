-- The leaf that each row of model_input, told apart by row_key, reaches in each of the trees.
-- The walk down to a leaf narrows the range of each slot. The ranges decide which rows reach it.
WITH RECURSIVE walk AS (
    SELECT tree_id, 1 AS node,
           repeat(['-infinity'::DOUBLE], 11) AS above, repeat(['infinity'::DOUBLE], 11) AS up_to
    FROM trees
    UNION ALL
    SELECT tree_id, 1 + if(goes_left, left_child[node], right_child[node]),
           [if(NOT goes_left AND slot = split_slot[node] + 1,
               greatest(bound, threshold[node]), bound)
            FOR bound, slot IN above],
           [if(goes_left AND slot = split_slot[node] + 1, least(bound, threshold[node]), bound)
            FOR bound, slot IN up_to]
    FROM walk JOIN trees USING (tree_id), (VALUES (true), (false)) AS sides (goes_left)
    WHERE split_slot[node] <> -1
),
leaves AS MATERIALIZED (
    SELECT tree_id, leaf_value[node] AS leaf_value,
           above[1] AS above_0, up_to[1] AS up_to_0,
           above[2] AS above_1, up_to[2] AS up_to_1,
           above[3] AS above_2, up_to[3] AS up_to_2,
           above[4] AS above_3, up_to[4] AS up_to_3,
           above[5] AS above_4, up_to[5] AS up_to_4,
           above[6] AS above_5, up_to[6] AS up_to_5,
           above[7] AS above_6, up_to[7] AS up_to_6,
           above[8] AS above_7, up_to[8] AS up_to_7,
           above[9] AS above_8, up_to[9] AS up_to_8,
           above[10] AS above_9, up_to[10] AS up_to_9,
           above[11] AS above_10, up_to[11] AS up_to_10
    FROM walk JOIN trees USING (tree_id)
    WHERE split_slot[node] = -1
)
SELECT row_key, tree_id, leaf_value
FROM model_input JOIN leaves ON coalesce(
    tx_amount > above_0 AND tx_amount <= up_to_0
    AND cust_avg_amt_7d > above_1 AND cust_avg_amt_7d <= up_to_1
    AND term_avg_amt_7d > above_2 AND term_avg_amt_7d <= up_to_2
    AND cust_tx_count_7d > above_3 AND cust_tx_count_7d <= up_to_3
    AND cust_max_amt_7d > above_4 AND cust_max_amt_7d <= up_to_4
    AND cust_min_amt_7d > above_5 AND cust_min_amt_7d <= up_to_5
    AND term_fraud_count_28d > above_6 AND term_fraud_count_28d <= up_to_6
    AND tx_day_of_week > above_7 AND tx_day_of_week <= up_to_7
    AND tx_hour_of_day > above_8 AND tx_hour_of_day <= up_to_8
    AND customer_id_enc > above_9 AND customer_id_enc <= up_to_9
    AND terminal_id_enc > above_10 AND terminal_id_enc <= up_to_10,
    false
)
