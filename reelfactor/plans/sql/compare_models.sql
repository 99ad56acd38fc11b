SELECT date_trunc('month', make_timestamp(epoch_us(a.ts)))::DATE AS month, count(*) AS examples,
       avg((a.score - a.rating) ^ 2) AS current_mse, avg((b.score - b.rating) ^ 2) AS archived_mse,
       avg(abs(a.score - b.score)) AS mean_shift
FROM scored_ratings a JOIN scored_ratings b USING (rating_id)
WHERE a.model_name = 'rating' AND b.model_name = 'archived'
GROUP BY 1
