-- The rank of each id of the history, a missing id counting as id 0.
SELECT key_kind, key_id, row_number() OVER (PARTITION BY key_kind ORDER BY key_id) - 1 AS code
FROM (
    SELECT 'customer' AS key_kind, coalesce(customer_id, 0) AS key_id FROM tx_history
    UNION
    SELECT 'terminal', coalesce(terminal_id, 0) FROM tx_history
)
