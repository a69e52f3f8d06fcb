-- The score log without failed calls or copies.
SELECT DISTINCT * REPLACE (coalesce(tx_fraud = 1, false)::INT AS tx_fraud),
       score > 0.5 AS is_flagged
FROM score_log
WHERE isfinite(score) AND score BETWEEN 0 AND 1
