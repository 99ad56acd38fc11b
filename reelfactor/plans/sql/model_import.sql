SELECT pos, w, v[1] AS v1, v[2] AS v2, v[3] AS v3, v[4] AS v4, v[5] AS v5
FROM model_rows WHERE model_name = 'archived'
