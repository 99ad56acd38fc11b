SELECT 'w' AS array_name, 5 * pos + generate_subscripts(v, 1) - 1 AS idx, unnest(v) AS weight
FROM model_rows WHERE model_name = 'rating'
UNION ALL
SELECT 'b', if(pos = -1, max(pos) OVER () + 1, pos), w
FROM model_rows WHERE model_name = 'rating'
