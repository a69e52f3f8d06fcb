WITH payments AS (SELECT * FROM $keyed_payments WHERE key_kind = 'terminal'),
histories AS (
    SELECT own.transaction_id, own.tx_datetime,
           earlier.transaction_id AS earlier_id, earlier.is_fraud
    FROM payments own
    JOIN payments earlier USING (key_id)
    WHERE earlier.place < own.place AND earlier.tx_datetime > own.previous_at - INTERVAL 28 DAY
),
standing AS (
    SELECT h.transaction_id, r.verdict
    FROM histories h
    JOIN fraud_reports r ON r.transaction_id = h.earlier_id AND r.reported_at < h.tx_datetime
    WHERE r.verdict IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY h.transaction_id, h.earlier_id ORDER BY r.reported_at DESC, r.report_id DESC
    ) = 1
),
labelled AS (SELECT transaction_id, count(*) AS frauds FROM histories WHERE is_fraud GROUP BY ALL),
reported AS (SELECT transaction_id, count(*) AS frauds FROM standing WHERE verdict = 1 GROUP BY ALL)
SELECT transaction_id,
       coalesce(labelled.frauds, 0)::DOUBLE AS term_fraud_count_28d,
       coalesce(reported.frauds, 0)::DOUBLE AS known_fraud_count_28d
FROM tx_history LEFT JOIN labelled USING (transaction_id) LEFT JOIN reported USING (transaction_id)
