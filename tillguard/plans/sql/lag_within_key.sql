WITH payments AS $keyed_payments,
previous AS (
    SELECT own.transaction_id, own.key_kind, earlier.transaction_id AS id, earlier.amount,
           epoch_us(own.tx_datetime) - epoch_us(earlier.tx_datetime) AS gap
    FROM payments own
    JOIN payments earlier USING (key_kind, key_id)
    WHERE earlier.place = own.place - 1
)
SELECT h.transaction_id,
       c.id AS cust_prev_id, c.amount AS cust_prev_amount, c.gap AS cust_gap_micros,
       t.id AS term_prev_id, t.amount AS term_prev_amount, t.gap AS term_gap_micros
FROM tx_history h
LEFT JOIN previous c ON c.transaction_id = h.transaction_id AND c.key_kind = 'customer'
LEFT JOIN previous t ON t.transaction_id = h.transaction_id AND t.key_kind = 'terminal'
