SELECT coalesce(genre, '(none)') AS genre, count(*) AS examples, count(DISTINCT user_id) AS raters,
       avg(rating) AS mean_rating, avg(score) AS mean_score, avg((score - rating) ^ 2) AS mse
FROM scored_ratings LEFT JOIN (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''
) USING (movie_id)
WHERE model_name = 'rating'
GROUP BY 1
