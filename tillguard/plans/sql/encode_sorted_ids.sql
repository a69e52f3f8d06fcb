SELECT DISTINCT request_id,
       CASE WHEN customer_id IS NOT NULL
            THEN dense_rank() OVER (ORDER BY customer_id NULLS LAST) - 1 END AS customer_id_enc,
       CASE WHEN terminal_id IS NOT NULL
            THEN dense_rank() OVER (ORDER BY terminal_id NULLS LAST) - 1 END AS terminal_id_enc
FROM scoring_requests
