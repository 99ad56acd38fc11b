WITH slopes AS (
    SELECT model_name, 'pending' AS kind, example_id AS id, 2 * (score - label) AS d
    FROM scored_pending WHERE model_name = 'rating' AND isfinite(label)
)
SELECT id AS example_id, pos, d * x + 0.01 * w AS grad_w,
       d * x * (vector[1] - v[1] * x) + 0.01 * v[1] AS grad_v1,
       d * x * (vector[2] - v[2] * x) + 0.01 * v[2] AS grad_v2,
       d * x * (vector[3] - v[3] * x) + 0.01 * v[3] AS grad_v3,
       d * x * (vector[4] - v[4] * x) + 0.01 * v[4] AS grad_v4,
       d * x * (vector[5] - v[5] * x) + 0.01 * v[5] AS grad_v5
FROM slopes JOIN terms USING (model_name, kind, id) JOIN factor_sums USING (model_name, kind, id)
UNION ALL BY NAME
SELECT id AS example_id, -1 AS pos, d + 0.01 * intercept AS grad_w
FROM slopes JOIN intercepts USING (model_name)
