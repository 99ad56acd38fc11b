-- The rank-sum form of the area, with tied scores sharing their mean rank.
SELECT model_name,
       count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM classifiers LEFT JOIN (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM classified
    WINDOW by_score AS (PARTITION BY model_name ORDER BY round(score, 6))
) USING (model_name)
GROUP BY model_name
