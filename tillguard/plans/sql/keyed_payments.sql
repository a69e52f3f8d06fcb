-- Each transaction once per key that it has, with its place and predecessor on that key's timeline.
SELECT *,
       row_number() OVER timeline AS place,
       lag(tx_datetime) OVER timeline AS previous_at
FROM (
    SELECT transaction_id, tx_datetime,
           unnest(['customer', 'terminal']) AS key_kind,
           unnest([customer_id, terminal_id]) AS key_id,
           CASE WHEN isfinite(tx_amount) THEN tx_amount END AS amount,
           coalesce(tx_fraud = 1, false) AS is_fraud
    FROM tx_history
)
WHERE key_id IS NOT NULL
WINDOW timeline AS (PARTITION BY key_kind, key_id ORDER BY tx_datetime, transaction_id)
