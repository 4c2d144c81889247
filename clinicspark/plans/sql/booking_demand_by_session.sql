-- booking requests and accounts per requested session
WITH b AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE action = 'book')
SELECT schedule_id, COUNT(*) AS requests, COUNT(DISTINCT user_id) AS accounts, MIN(request_time) AS first_request,
       MAX(request_time) AS last_request
FROM b WHERE schedule_id IS NOT NULL GROUP BY schedule_id
