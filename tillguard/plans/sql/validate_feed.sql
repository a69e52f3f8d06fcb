WITH parsed AS (
    SELECT delivery_id, transaction_id, tx_amount, tx_fraud, count(*) AS copies,
           CASE WHEN trim(tx_datetime, ' ') NOT LIKE '0000%' AND regexp_full_match(
                    tx_datetime, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})? *')
                THEN try_cast(trim(tx_datetime) AS TIMESTAMP) END AS paid_at
    FROM tx_feed
    GROUP BY ALL
)
SELECT delivery_id, transaction_id, copies,
       CASE WHEN transaction_id IS NULL THEN 'no_id'
            WHEN paid_at IS NULL THEN 'bad_time'
            WHEN isinf(tx_amount) THEN 'bad_amount'
            WHEN tx_fraud NOT IN (0, 1) THEN 'bad_label'
            ELSE 'ok' END AS status,
       paid_at AS tx_datetime,
       paid_at::DATE AS tx_date,
       (isodow(paid_at) - 1)::INT AS tx_day_of_week,
       hour(paid_at)::INT AS tx_hour_of_day
FROM parsed
