SELECT user_id, movie_id, rank::INTEGER AS rank, score, coalesce(marked, false) AS is_seen
FROM best_movies LEFT JOIN (SELECT *, true AS marked FROM seen_pairs) USING (user_id, movie_id)
WHERE user_id IN (SELECT user_id FROM refresh_queue)
