SELECT movie_id, usable, pos, val, is_candidate, is_cold_start FROM typed_movies
