WITH number_text AS (
    SELECT text, TRY_CAST(trim(text, ' ') AS DOUBLE) AS number
    FROM (
        SELECT unnest(string_split(val, ' ')) AS text FROM movies
        UNION SELECT rating FROM web_requests
    )
    WHERE regexp_full_match(trim(text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(text, ' ') AS DOUBLE))
),
movie_pieces AS (
    SELECT movie_id, unnest(positions) AS position, unnest(amounts) AS amount,
           unnest(range(greatest(len(positions), len(amounts)))) AS place
    FROM (
        SELECT movie_id,
               list_filter(string_split(pos, ' '), lambda piece: piece <> '') AS positions,
               list_filter(string_split(val, ' '), lambda piece: piece <> '') AS amounts
        FROM movies
    )
),
parsed_movies AS (
    SELECT movie_id, list(position ORDER BY place) AS pos, list(number ORDER BY place) AS val,
           count(DISTINCT position) = count(*) AND count(number) = count(*) AS sound
    FROM (
        SELECT movie_id, place, number,
               if(regexp_full_match(position, '[0-9]{1,18}'), TRY_CAST(position AS BIGINT), NULL)
                   AS position
        FROM movie_pieces LEFT JOIN number_text ON text = amount
    )
    GROUP BY movie_id
),
typed_movies AS (
    SELECT movie_id,
           m.pos IS NOT NULL AND m.val IS NOT NULL AND coalesce(sound, true) AS usable,
           if(usable, coalesce(p.pos, []), NULL) AS pos,
           if(usable, coalesce(p.val, []), NULL) AS val,
           coalesce(usable AND isfinite(review_score) AND review_score > 5, false) AS is_candidate,
           coalesce(isfinite(review_score) AND review_score > 8, false) AS is_cold_start
    FROM movies m LEFT JOIN parsed_movies p USING (movie_id)
),
title_owners AS (
    SELECT title, min(movie_id) AS movie_id, count(*) AS entries
    FROM movies WHERE title IS NOT NULL GROUP BY title
),
user_features AS (
    SELECT user_id, pos, val FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pos, val) = 1
),
name_owners AS (
    SELECT user_name, min(user_id) AS user_id
    FROM users WHERE user_name IS NOT NULL GROUP BY user_name
),
feature_space AS (
    SELECT coalesce(max(pos) + 1, 0) AS width,
           greatest(coalesce(max(pos) + 1, 0), (SELECT max(user_id) + 1 FROM users)) AS next_free
    FROM (SELECT pos FROM users UNION ALL SELECT unnest(pos) FROM typed_movies)
),
seen_pairs AS (
    SELECT DISTINCT * FROM (SELECT user_id, unnest(seen) AS movie_id FROM seen_lists)
    WHERE movie_id IS NOT NULL
),
listed_pairs AS (
    SELECT user_id, movie_id, min(slot)::INTEGER AS slot
    FROM (
        SELECT user_id, unnest(rec) AS movie_id, generate_subscripts(rec, 1) AS slot
        FROM recommendations
    ) SEMI JOIN movies USING (movie_id)
    GROUP BY ALL
),
submissions AS (
    SELECT request_id, ts, user_name, number AS rating, movie_id, pos, val,
           CASE WHEN user_name IS NULL THEN 'no_name'
                WHEN number IS NULL THEN 'bad_rating'
                WHEN movie_id IS NULL THEN 'unknown_title'
                WHEN NOT usable THEN 'bad_movie'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT * FROM web_requests WHERE route = 'new_rating') r
    LEFT JOIN number_text ON text = r.rating
    LEFT JOIN title_owners USING (title)
    LEFT JOIN typed_movies USING (movie_id)
),
names_after_registration AS (
    SELECT user_name, user_id, pos, val, false AS is_new
    FROM name_owners JOIN user_features USING (user_id)
    UNION ALL
    SELECT user_name, new_id, new_id, 1, true
    FROM (
        SELECT user_name, next_free + row_number() OVER (ORDER BY ts, request_id) - 1 AS new_id
        FROM (
            SELECT * FROM submissions ANTI JOIN name_owners USING (user_name)
            WHERE status = 'accepted'
            QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY ts, request_id) = 1
        ), feature_space
    )
),
model_shapes(model_name, k, loss) AS (
    VALUES ('rating', 5, 'mse'), ('like', 4, 'logloss'), ('dense', 4, 'logloss')
),
sound_weights AS (
    SELECT model_name, pos, w, v
    FROM (SELECT *, 1 AS priority FROM base_weights UNION ALL SELECT *, 2 FROM user_weights)
    JOIN model_shapes USING (model_name)
    WHERE isfinite(w) AND (
        pos = -1 OR pos >= 0 AND len(v) = k AND len(list_filter(v, lambda f: isfinite(f))) = k
    )
    QUALIFY row_number() OVER (PARTITION BY model_name, pos ORDER BY priority) = 1
),
sound_blocks AS (
    SELECT * FROM flat_weights
    WHERE first_pos >= 0 AND len(w) = 5 * (len(b) - 1)
      AND len(list_filter(w || b, lambda x: isfinite(x))) = len(w) + len(b)
),
model_rows AS (
    SELECT * FROM sound_weights WHERE pos >= 0
    UNION ALL
    SELECT model_name, -1, coalesce(w, 0), []
    FROM model_shapes LEFT JOIN (FROM sound_weights WHERE pos = -1) USING (model_name)
    UNION ALL
    SELECT 'archived', first_pos + i, weight, factors
    FROM (SELECT first_pos, unnest(range(len(b))) AS i, unnest(b) AS weight FROM sound_blocks)
    JOIN (
        SELECT first_pos, place // 5 AS i, list(factor ORDER BY place) AS factors
        FROM (
            SELECT first_pos, unnest(range(len(w))) AS place, unnest(w) AS factor FROM sound_blocks
        )
        GROUP BY ALL
    ) USING (first_pos, i)
    QUALIFY row_number() OVER (PARTITION BY first_pos + i ORDER BY first_pos) = 1
    UNION ALL
    (SELECT 'archived', -1, b[-1], [] FROM sound_blocks ORDER BY first_pos LIMIT 1)
),
intercepts AS (SELECT model_name, w AS intercept FROM model_rows WHERE pos = -1),
-- Every well-formed list of features, with each model that is applied to its kind.
feature_sets AS (
    SELECT kind, id, pos, val, unnest(model_names) AS model_name
    FROM (
        SELECT 'movie' AS kind, movie_id AS id, pos, val,
               ['rating', 'like', 'archived'] AS model_names
        FROM typed_movies
        UNION ALL SELECT 'pending', example_id, pos, val, ['rating', 'like'] FROM pending_examples
        UNION ALL SELECT 'dense', example_id, range(16), features, ['dense'] FROM dense_examples
    )
    WHERE len(pos) = len(val)
      AND len(list_distinct(list_filter(pos, lambda p: p >= 0))) = len(pos)
      AND len(list_filter(val, lambda x: isfinite(x))) = len(val)
),
terms AS (
    SELECT model_name, kind, id, pos, x, w, v
    FROM (SELECT model_name, kind, id, unnest(pos) AS pos, unnest(val) AS x FROM feature_sets)
    JOIN model_rows USING (model_name, pos)
),
set_scores AS (
    SELECT model_name, kind, id, intercept + coalesce(linear, 0) + coalesce(pairwise, 0) AS score
    FROM feature_sets
    JOIN intercepts USING (model_name)
    LEFT JOIN (
        SELECT model_name, kind, id, count(*) AS known, sum(w * x) AS linear FROM terms GROUP BY ALL
    ) USING (model_name, kind, id)
    LEFT JOIN (
        SELECT model_name, kind, id, sum(list_dot_product(a.v, b.v) * a.x * b.x) AS pairwise
        FROM terms a JOIN terms b USING (model_name, kind, id)
        WHERE a.pos < b.pos
        GROUP BY ALL
    ) USING (model_name, kind, id)
    WHERE coalesce(known, 0) = len(pos)
),
factor_sums AS (
    SELECT model_name, kind, id, list(total ORDER BY f) AS vector
    FROM (
        SELECT model_name, kind, id, f, sum(x * factor) AS total
        FROM (SELECT *, unnest(v) AS factor, generate_subscripts(v, 1) AS f FROM terms)
        GROUP BY ALL
    )
    GROUP BY ALL
),
scorable_movies AS (
    SELECT model_name, movie_id, is_candidate, score, vector
    FROM set_scores
    LEFT JOIN factor_sums USING (model_name, kind, id)
    JOIN typed_movies ON kind = 'movie' AND movie_id = id
),
user_terms AS (
    SELECT model_name, user_id, val, w, v FROM user_features JOIN model_rows USING (pos)
),
candidate_scores AS (
    SELECT user_id, movie_id, score + val * (w + coalesce(list_dot_product(v, vector), 0)) AS score
    FROM user_terms JOIN scorable_movies USING (model_name)
    WHERE model_name = 'rating' AND is_candidate
),
rater_terms AS MATERIALIZED (
    SELECT * FROM ratings JOIN user_terms USING (user_id) WHERE isfinite(rating)
),
scored_ratings AS (
    SELECT model_name, rating_id, ts, user_id, movie_id, rating, is_candidate,
           score + val * (w + coalesce(list_dot_product(v, vector), 0)) AS score
    FROM rater_terms JOIN scorable_movies USING (model_name, movie_id)
),
scored_pending AS (
    SELECT model_name, example_id, label, score
    FROM pending_examples JOIN set_scores ON kind = 'pending' AND id = example_id
),
classified AS (
    SELECT model_name, rating >= 3 AS positive, score FROM scored_ratings WHERE model_name = 'like'
    UNION ALL
    SELECT model_name, label <> 0, score
    FROM dense_examples JOIN set_scores ON kind = 'dense' AND id = example_id
    WHERE isfinite(label)
),
classifiers AS (SELECT model_name FROM model_shapes WHERE loss = 'logloss'),
best_movies AS (
    SELECT user_id, movie_id, score,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id) AS rank
    FROM candidate_scores
    QUALIFY rank <= 350
)
