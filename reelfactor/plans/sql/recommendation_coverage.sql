SELECT *, row_number() OVER by_exposure AS exposure_rank,
       sum(lists) OVER by_exposure / nullif(sum(lists) OVER (), 0) AS cumulative_share
FROM (
    SELECT movie_id,
           (SELECT count(*) FROM listed_pairs l WHERE l.movie_id = m.movie_id) AS lists,
           (SELECT count(DISTINCT user_id) FROM ratings r WHERE r.movie_id = m.movie_id) AS raters
    FROM movies m
)
WINDOW by_exposure AS (ORDER BY lists DESC, movie_id)
