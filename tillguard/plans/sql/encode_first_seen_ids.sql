WITH firsts AS (
    SELECT transaction_id,
           CASE WHEN customer_id IS NOT NULL
                THEN min(time_position) OVER (PARTITION BY customer_id) END AS customer_first,
           CASE WHEN terminal_id IS NOT NULL
                THEN min(time_position) OVER (PARTITION BY terminal_id) END AS terminal_first
    FROM tx_history JOIN $order_by_time USING (transaction_id)
)
SELECT transaction_id,
       CASE WHEN customer_first IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY customer_first NULLS LAST) - 1 END AS customer_id_enc,
       CASE WHEN terminal_first IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY terminal_first NULLS LAST) - 1 END AS terminal_id_enc
FROM firsts
