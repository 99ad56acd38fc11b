SELECT user_id, movie_id, slot, title, genres, director_name,
       actor_1_name AS actor1_name, actor_2_name AS actor2_name, country,
       if(isfinite(review_score), review_score, NULL) AS review_score
FROM listed_pairs JOIN movies USING (movie_id)
