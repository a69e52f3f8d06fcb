WITH cleaned AS (
    SELECT *, CASE WHEN isfinite(tx_amount) THEN tx_amount END AS amount,
           batch_date - tx_datetime::DATE AS days_late
    FROM tx_history
),
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY tx_datetime, customer_id, terminal_id, amount ORDER BY transaction_id
    ) AS occurrence
    FROM cleaned
)
SELECT batch_date,
       count(*) AS loaded_rows,
       count(*) FILTER (tx_fraud = 1) AS frauds,
       count(*) FILTER (tx_fraud IS NULL) AS missing_labels,
       count(*) FILTER (customer_id IS NULL) AS missing_customers,
       count(*) FILTER (terminal_id IS NULL) AS missing_terminals,
       count(*) FILTER (amount IS NULL) AS missing_amounts,
       count(*) FILTER (days_late > 0) AS late_rows,
       greatest(max(days_late), 0)::INT AS max_days_late,
       count(*) FILTER (occurrence > 1) AS repeated_rows
FROM numbered
GROUP BY ALL
