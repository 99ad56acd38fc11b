WITH directed AS (
    SELECT * FROM scorable_movies
    WHERE model_name = 'rating' AND len(list_filter(vector, lambda f: f <> 0)) > 0
)
SELECT movie_id, similar_movie_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(cosine, 6) DESC, similar_movie_id
       )::INTEGER AS rank,
       cosine
FROM (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM directed a JOIN directed b ON b.is_candidate AND a.movie_id <> b.movie_id
)
QUALIFY rank <= 10
