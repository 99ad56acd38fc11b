SELECT rating_id, score, 1 / (1 + exp(-score)) AS probability, score >= 0 AS predicted
FROM scored_ratings WHERE model_name = 'like'
