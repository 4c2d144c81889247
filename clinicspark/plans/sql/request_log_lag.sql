-- rows, distinct requests, repeats and lateness per action
WITH r AS (SELECT action, COUNT(*) AS rows FROM request_log GROUP BY action),
d AS (
  SELECT action, COUNT(*) AS requests,
         SUM(CASE WHEN EPOCH_US(logged_at) - EPOCH_US(request_time) > 3600000000 THEN 1 ELSE 0 END) AS late_requests,
         MAX((EPOCH_US(logged_at) - EPOCH_US(request_time)) / 1e6) AS max_lag_seconds
  FROM (SELECT DISTINCT ON (request_id) * FROM request_log) GROUP BY action
)
SELECT r.action, r.rows, d.requests, r.rows - d.requests AS repeated, d.late_requests, d.max_lag_seconds
FROM r JOIN d ON d.action = r.action
