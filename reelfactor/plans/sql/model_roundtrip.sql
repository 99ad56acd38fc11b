SELECT model_name, pos, w, v, k, loss, max(pos) OVER (PARTITION BY model_name) + 1 AS model_width
FROM model_rows JOIN model_shapes USING (model_name)
