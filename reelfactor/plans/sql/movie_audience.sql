SELECT movie_id, user_id,
       row_number() OVER (
           PARTITION BY movie_id ORDER BY round(score, 6) DESC, user_id
       )::INTEGER AS rank,
       score
FROM candidate_scores ANTI JOIN seen_pairs USING (user_id, movie_id)
QUALIFY rank <= 40
