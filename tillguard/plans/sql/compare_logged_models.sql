WITH scores AS $usable_scores
SELECT a.model_name AS model_a, b.model_name AS model_b, a.tx_fraud AS actual,
       count(*) FILTER (a.is_flagged AND b.is_flagged) AS both_flagged,
       count(*) FILTER (a.is_flagged AND NOT b.is_flagged) AS only_a,
       count(*) FILTER (NOT a.is_flagged AND b.is_flagged) AS only_b,
       count(*) FILTER (NOT a.is_flagged AND NOT b.is_flagged) AS neither,
       avg(abs(a.score - b.score)) AS mean_abs_difference
FROM scores a JOIN scores b USING (transaction_id)
WHERE a.model_name < b.model_name
GROUP BY ALL
