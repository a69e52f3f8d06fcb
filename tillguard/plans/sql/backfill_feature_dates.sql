SELECT transaction_id, tx_date, cust_avg_amt_7d, term_avg_amt_7d, cust_tx_count_7d,
       cust_max_amt_7d, cust_min_amt_7d, term_fraud_count_28d
FROM $transaction_features
WHERE tx_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
