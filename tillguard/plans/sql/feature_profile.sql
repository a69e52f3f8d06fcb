SELECT feature, tx_fraud,
       count(*) AS transactions,
       count(*) FILTER (feature_value = 0) AS zero_rows,
       min(feature_value) AS min_value, max(feature_value) AS max_value,
       avg(feature_value) AS mean_value, stddev_pop(feature_value) AS std_value
FROM $feature_values
GROUP BY ALL
