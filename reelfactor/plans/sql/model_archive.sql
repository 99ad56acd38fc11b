WITH weights AS (SELECT * FROM model_rows WHERE model_name = 'rating' AND pos >= 0),
starts AS (
    SELECT pos AS first_pos FROM weights
    WHERE pos % 1024 = 0 OR pos - 1 NOT IN (SELECT pos FROM weights)
)
SELECT first_pos, flatten(list(v ORDER BY pos)) AS w,
       list_append(list(weights.w ORDER BY pos), intercept) AS b
FROM weights ASOF JOIN starts ON pos >= first_pos JOIN intercepts USING (model_name)
GROUP BY first_pos, intercept
