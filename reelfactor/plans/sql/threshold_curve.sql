SELECT DISTINCT level,
       count(*) FILTER (positive) OVER downwards AS true_pos,
       count(*) FILTER (NOT positive) OVER downwards AS false_pos,
       true_pos / (true_pos + false_pos) AS "precision",
       true_pos / nullif(count(*) FILTER (positive) OVER (), 0) AS recall,
       false_pos / nullif(count(*) FILTER (NOT positive) OVER (), 0) AS false_pos_rate
FROM (SELECT *, floor(1000 * score)::BIGINT AS level FROM classified WHERE model_name = 'like')
WINDOW downwards AS (ORDER BY level DESC)
