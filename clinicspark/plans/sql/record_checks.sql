-- examination lines of every distinct save: token i paired with result i, or '无' when absent
WITH s AS (SELECT DISTINCT ON (request_id) request_id, checks, check_results FROM request_log WHERE action = 'save'),
t AS (
  SELECT request_id, i - 1 AS position, checks[i] AS token,
         CASE WHEN i <= COALESCE(len(check_results), 0) THEN check_results[i] ELSE '无' END AS result
  FROM s, range(1, COALESCE(len(checks), 0) + 1) AS r(i)
), p AS (
  SELECT *, regexp_extract(split_part(token, ':', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS digits FROM t
  WHERE token IS NOT NULL AND token <> 'none'
)
SELECT p.request_id, CAST(p.position AS INTEGER) AS position, TRY_CAST(p.digits AS BIGINT) AS item_id, p.result,
       1 AS quantity, (p.result IS NULL OR p.result <> '无') AS billed
FROM p JOIN check_item c ON c.item_id = TRY_CAST(p.digits AS BIGINT)
WHERE p.digits <> ''
