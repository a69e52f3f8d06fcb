SELECT f.transaction_id, v.tx_datetime, f.customer_id, f.terminal_id,
       CASE WHEN isfinite(f.tx_amount) THEN f.tx_amount END AS tx_amount,
       f.tx_fraud, delivery_id, f.delivered_at
FROM tx_feed f JOIN $validate_feed v USING (delivery_id)
WHERE v.status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY f.transaction_id ORDER BY f.delivered_at DESC, delivery_id DESC
) = 1
