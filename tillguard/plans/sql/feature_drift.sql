WITH monthly AS MATERIALIZED (
    SELECT feature, date_trunc('month', tx_date)::DATE AS month_start, round(feature_value, 6) AS x
    FROM $feature_values
),
baseline AS (
    SELECT feature, list(x ORDER BY x) AS sorted
    FROM monthly
    WHERE month_start = (SELECT min(month_start) FROM monthly)
    GROUP BY ALL
),
edges AS (
    SELECT DISTINCT feature, sorted[(k * len(sorted) + 9) // 10] AS edge
    FROM baseline, range(1, 10) AS deciles (k)
),
bins AS (
    SELECT feature, edge AS up_to,
           lag(edge, 1, '-infinity') OVER (PARTITION BY feature ORDER BY edge) AS above,
           count(*) OVER (PARTITION BY feature) AS bins
    FROM (SELECT * FROM edges UNION ALL SELECT feature, 'infinity'::DOUBLE FROM baseline)
),
shares AS (
    SELECT feature, month_start, up_to, bins, count(*) AS transactions,
           (count(*) FILTER (x > above AND x <= up_to) + 0.5) / (count(*) + 0.5 * bins) AS p
    FROM monthly JOIN bins USING (feature)
    GROUP BY feature, month_start, up_to, bins
)
SELECT feature, month_start, transactions, bins::INT AS bins,
       sum((p - q) * ln(p / q)) AS stability_index
FROM (SELECT *, arg_min(p, month_start) OVER (PARTITION BY feature, up_to) AS q FROM shares)
GROUP BY ALL
