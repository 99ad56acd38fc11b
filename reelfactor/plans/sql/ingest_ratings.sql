SELECT request_id, status, user_id, movie_id, rating,
       list_append(s.pos, u.pos) AS pos, list_append(s.val, u.val) AS val
FROM submissions s JOIN names_after_registration u USING (user_name)
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT request_id, status FROM submissions WHERE status <> 'accepted'
