WITH RECURSIVE frauds AS (SELECT * FROM $keyed_payments WHERE is_fraud),
links AS MATERIALIZED (
    SELECT a.transaction_id, b.transaction_id AS partner_id
    FROM frauds a JOIN frauds b USING (key_kind, key_id)
    WHERE greatest(a.tx_datetime, b.tx_datetime)
          < least(a.tx_datetime, b.tx_datetime) + to_days(if(key_kind = 'customer', 7, 28))
),
reached AS (
    SELECT transaction_id, transaction_id AS origin FROM tx_history WHERE tx_fraud = 1
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (transaction_id)
)
SELECT transaction_id, min(origin) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
