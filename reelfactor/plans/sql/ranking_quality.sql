SELECT user_id, liked, hits, best_rank, hits / liked AS recall,
       gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(liked, 350))]) AS ndcg
FROM (
    SELECT user_id, count(*) AS liked, count(rank) AS hits, min(rank)::INTEGER AS best_rank,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (
        SELECT DISTINCT user_id, movie_id FROM scored_ratings
        WHERE model_name = 'rating' AND is_candidate AND rating >= 3
    ) LEFT JOIN best_movies USING (user_id, movie_id)
    GROUP BY user_id
)
