WITH losses AS (
    SELECT model_name, score,
           if(tx_fraud = 1 AND isfinite(tx_amount), round_even(tx_amount * 100, 0), 0) AS cents
    FROM $usable_scores
),
options AS (
    SELECT model_name, score AS cutoff, count(*) OVER at_or_above AS reviews,
           sum(cents) OVER (PARTITION BY model_name) - sum(cents) OVER at_or_above AS missed
    FROM losses
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY score DESC)
    UNION
    SELECT model_name, NULL, 0, sum(cents) FROM losses GROUP BY model_name
)
SELECT model_name, cutoff, reviews, missed / 100 AS missed_amount,
       (missed + 500 * reviews) / 100 AS total_cost
FROM options
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, reviews) = 1
