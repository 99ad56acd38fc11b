SELECT user_id, coalesce(kept, []) AS rec,
       (coalesce(len(r.rec), 0) - coalesce(len(kept), 0))::INTEGER AS removed,
       coalesce(len(kept), 0) < 10 AS needs_refresh
FROM recommendations r LEFT JOIN (
    SELECT user_id, list(movie_id ORDER BY slot) AS kept
    FROM listed_pairs
    ANTI JOIN seen_pairs USING (user_id, movie_id)
    ANTI JOIN ratings USING (user_id, movie_id)
    GROUP BY user_id
) USING (user_id)
