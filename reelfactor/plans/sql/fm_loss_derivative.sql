SELECT example_id, loss, if(loss = 'mse', label, if(label >= 3, 1, -1)) AS target, score,
       if(loss = 'mse', 2 * (score - target), -target / (1 + exp(target * score))) AS derivative
FROM scored_pending JOIN model_shapes USING (model_name)
WHERE isfinite(label)
