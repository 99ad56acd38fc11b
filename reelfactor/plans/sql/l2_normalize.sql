SELECT pos, w / linear AS w, v[1] / factors AS v1, v[2] / factors AS v2, v[3] / factors AS v3,
       v[4] / factors AS v4, v[5] / factors AS v5
FROM (
    SELECT *,
           coalesce(nullif(sqrt(sum(w * w) OVER ()), 0), 1) AS linear,
           coalesce(nullif(sqrt(sum(list_sum([f * f FOR f IN v])) OVER ()), 0), 1) AS factors
    FROM model_rows WHERE model_name = 'rating'
)
