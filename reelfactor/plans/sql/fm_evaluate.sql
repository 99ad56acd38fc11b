SELECT 'ratings' AS data_set, count(*) AS examples,
       (SELECT count(*) FROM ratings) - count(*) AS skipped, avg((score - rating) ^ 2) AS mse
FROM scored_ratings WHERE model_name = 'rating'
UNION ALL
SELECT 'pending', count(*),
       (SELECT count(*) FROM pending_examples) - count(*), avg((score - label) ^ 2)
FROM scored_pending WHERE model_name = 'rating' AND isfinite(label)
