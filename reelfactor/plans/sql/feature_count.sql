WITH of_movies AS (SELECT DISTINCT unnest(pos) AS pos FROM typed_movies),
of_users AS (SELECT DISTINCT pos FROM users),
of_model AS (SELECT pos FROM model_rows WHERE model_name = 'rating')
SELECT width,
       (SELECT count(*) FROM of_movies) AS movie_positions,
       (SELECT count(*) FROM of_users) AS user_positions,
       (SELECT max(pos) + 1 FROM of_model) AS model_width,
       (SELECT count(*) FROM (FROM of_movies UNION FROM of_users EXCEPT FROM of_model))
           AS missing_positions
FROM feature_space
