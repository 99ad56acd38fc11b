SELECT day, outcome, count(*) AS requests, count(DISTINCT user_name) AS names,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (
    SELECT make_timestamp(epoch_us(ts))::DATE AS day, user_name,
           CASE WHEN user_id IS NULL THEN 'unknown_name'
                WHEN user_id NOT IN (SELECT user_id FROM listed_pairs) THEN 'no_list'
                ELSE 'personal' END AS outcome
    FROM (SELECT DISTINCT * FROM web_requests WHERE route = 'show')
    LEFT JOIN name_owners USING (user_name)
)
GROUP BY day, outcome
