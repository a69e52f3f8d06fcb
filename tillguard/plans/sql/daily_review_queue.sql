WITH customers AS (
    SELECT model_name, tx_datetime::DATE AS tx_date, customer_id,
           max(score) AS top_score,
           first(transaction_id ORDER BY score DESC, transaction_id) AS top_transaction_id,
           count(*) FILTER (is_flagged) AS flagged_rows,
           bool_or(tx_fraud = 1) AS had_fraud
    FROM $usable_scores
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, tx_date,
       row_number() OVER (
           PARTITION BY model_name, tx_date ORDER BY top_score DESC, customer_id
       )::INT AS queue_rank,
       customer_id, top_score, top_transaction_id, flagged_rows, had_fraud
FROM customers
QUALIFY queue_rank <= 25
