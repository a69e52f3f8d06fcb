WITH waited AS (
    SELECT date_trunc('month', tx_datetime)::DATE AS month_start, wait_days,
           EXISTS (
               SELECT * FROM fraud_reports r
               WHERE r.transaction_id = h.transaction_id AND verdict = 1
                 AND reported_at < tx_datetime + to_days(wait_days)
           ) AS is_reported
    FROM tx_history h, (VALUES (1), (3), (7), (14), (28), (56)) AS waits (wait_days)
    WHERE tx_fraud = 1
)
SELECT month_start, wait_days, count(*) AS frauds, count(*) FILTER (is_reported) AS reported,
       avg(is_reported::INT) AS reported_share
FROM waited
GROUP BY ALL
