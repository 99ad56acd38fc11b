SELECT user_id, q.pos, markers,
       CASE WHEN u.pos IS NULL THEN 'unknown_user'
            WHEN w IS NULL THEN 'not_in_model'
            ELSE 'ready' END AS status
FROM (SELECT user_id, min(pos) AS pos, count(*) AS markers FROM refresh_queue GROUP BY user_id) q
LEFT JOIN user_features u USING (user_id)
LEFT JOIN model_rows m ON model_name = 'rating' AND m.pos = u.pos
