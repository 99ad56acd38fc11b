SELECT title, movie_id, entries, usable AS rateable
FROM title_owners JOIN typed_movies USING (movie_id)
