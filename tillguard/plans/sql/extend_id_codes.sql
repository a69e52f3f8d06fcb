WITH ids AS (
    SELECT key_kind, key_id, false AS is_new FROM $training_codes
    UNION ALL
    SELECT 'customer', coalesce(customer_id, 0), true FROM tx_feed
    UNION ALL
    SELECT 'terminal', coalesce(terminal_id, 0), true FROM tx_feed
)
SELECT key_kind, key_id,
       row_number() OVER (PARTITION BY key_kind ORDER BY is_new, key_id) - 1 AS code,
       is_new
FROM (SELECT key_kind, key_id, bool_and(is_new) AS is_new FROM ids GROUP BY ALL)
