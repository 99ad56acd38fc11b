SELECT user_id,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (movie_id IS NOT NULL), []) AS seen,
       count(movie_id) AS seen_count,
       count(movie_id) - count(earlier) AS added
FROM (SELECT user_id FROM seen_lists UNION SELECT user_id FROM ratings)
LEFT JOIN (FROM seen_pairs UNION SELECT user_id, movie_id FROM ratings) USING (user_id)
LEFT JOIN (SELECT *, true AS earlier FROM seen_pairs) USING (user_id, movie_id)
GROUP BY user_id
