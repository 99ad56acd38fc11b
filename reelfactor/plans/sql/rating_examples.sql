SELECT rating_id,
       CASE WHEN NOT coalesce(isfinite(rating), false) THEN 'bad_rating'
            WHEN u.pos IS NULL THEN 'unknown_user'
            WHEN usable IS NULL THEN 'unknown_movie'
            WHEN NOT usable THEN 'bad_movie'
            ELSE 'ok' END AS status,
       if(status = 'ok', rating, NULL) AS label,
       if(status = 'ok', list_append(m.pos, u.pos), NULL) AS pos,
       if(status = 'ok', list_append(m.val, u.val), NULL) AS val
FROM ratings LEFT JOIN user_features u USING (user_id) LEFT JOIN typed_movies m USING (movie_id)
