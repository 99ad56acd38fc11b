SELECT model_name,
       count(*) FILTER (score >= 0 AND positive) AS true_pos,
       count(*) FILTER (score >= 0 AND NOT positive) AS false_pos,
       count(*) FILTER (score < 0 AND NOT positive) AS true_neg,
       count(*) FILTER (score < 0 AND positive) AS false_neg,
       avg(((score >= 0) = positive)::INTEGER) AS accuracy
FROM classifiers LEFT JOIN classified USING (model_name)
GROUP BY model_name
