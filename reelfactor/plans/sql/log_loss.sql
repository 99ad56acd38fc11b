SELECT model_name, count(p) AS examples, avg(-ln(if(positive, p, 1 - p))) AS log_loss
FROM classifiers LEFT JOIN (
    SELECT *, least(greatest(1 / (1 + exp(-score)), 1e-12), 1 - 1e-12) AS p FROM classified
) USING (model_name)
GROUP BY model_name
