SELECT transaction_id, tx_date,
       first(fraud_probability ORDER BY place) AS fraud_probability,
       first(nullif(feature, 'none') ORDER BY round(margin, 12), place) AS main_reason,
       first(if(feature = 'none', NULL, fraud_probability) ORDER BY round(margin, 12), place)
           AS probability_without
FROM $ablated_scores
GROUP BY ALL
HAVING first(is_flagged ORDER BY place)
