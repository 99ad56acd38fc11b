SELECT model_name, count(score) AS examples, count(*) FILTER (positive) AS positives,
       avg(precision_here) FILTER (positive) AS average_precision
FROM classifiers LEFT JOIN (
    SELECT *, avg(positive::INTEGER) OVER by_score AS precision_here
    FROM classified
    WINDOW by_score AS (PARTITION BY model_name ORDER BY round(score, 6) DESC)
) USING (model_name)
GROUP BY model_name
