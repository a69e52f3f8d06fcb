WITH deciding AS (
    SELECT transaction_id, report_id, reported_at, verdict
    FROM fraud_reports
    WHERE verdict IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY reported_at DESC, report_id DESC
    ) = 1
)
SELECT transaction_id, h.tx_fraud AS old_label, coalesce(verdict, h.tx_fraud) AS tx_fraud,
       report_id, reported_at,
       coalesce(verdict, h.tx_fraud) IS DISTINCT FROM h.tx_fraud AS is_changed
FROM tx_history h LEFT JOIN deciding USING (transaction_id)
