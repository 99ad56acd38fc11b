SELECT user_id, issue, count(*) AS cases
FROM (
    SELECT user_id, 'repeated_id' AS issue FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id) > 1
    UNION ALL
    SELECT u.user_id, 'shadowed_name'
    FROM (SELECT DISTINCT user_id, user_name FROM users) u JOIN name_owners o USING (user_name)
    WHERE o.user_id < u.user_id
    UNION ALL
    SELECT user_id, 'unknown_rater' FROM ratings ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT user_id, 'unknown_movie' FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT user_id, 'bad_rating' FROM ratings WHERE NOT coalesce(isfinite(rating), false)
    UNION ALL
    SELECT user_id, 'not_marked_seen'
    FROM (SELECT user_id, movie_id FROM ratings EXCEPT FROM seen_pairs)
)
GROUP BY ALL
