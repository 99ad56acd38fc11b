SELECT user_name, rating_id, title, if(isfinite(rating), rating, NULL) AS rating
FROM (SELECT DISTINCT user_name FROM web_requests WHERE route = 'history')
JOIN name_owners USING (user_name)
JOIN ratings USING (user_id)
JOIN movies USING (movie_id)
