-- every medication and examination token of the distinct saves, parsed
WITH s AS (SELECT DISTINCT ON (request_id) request_id, medications, checks FROM request_log WHERE action = 'save'),
t AS (
  SELECT request_id, 'medications' AS list_name, i - 1 AS position, medications[i] AS token
  FROM s, range(1, COALESCE(len(medications), 0) + 1) AS r(i)
  UNION ALL
  SELECT request_id, 'checks', i - 1, checks[i] FROM s, range(1, COALESCE(len(checks), 0) + 1) AS r(i)
), p AS (
  SELECT *,
    CASE WHEN list_name = 'medications' AND len(string_split(token, ':')) = 2
         THEN TRY_CAST(regexp_extract(string_split(token, ':')[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS m_item,
    CASE WHEN list_name = 'medications' AND len(string_split(token, ':')) = 2
         THEN TRY_CAST(regexp_extract(string_split(token, ':')[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS m_qty,
    TRY_CAST(regexp_extract(split_part(token, ':', 1), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS c_item
  FROM t
), q AS (
  SELECT *, CASE WHEN token = 'none' THEN 'NONE'
                 WHEN list_name = 'medications' AND m_item IS NOT NULL AND m_qty IS NOT NULL THEN 'OK'
                 WHEN list_name = 'checks' AND c_item IS NOT NULL THEN 'OK'
                 ELSE 'MALFORMED' END AS status
  FROM p
)
SELECT request_id, list_name, CAST(position AS INTEGER) AS position, token, status,
       CASE WHEN status = 'OK' THEN (CASE WHEN list_name = 'medications' THEN m_item ELSE c_item END) END AS item_id,
       CASE WHEN status = 'OK' THEN (CASE WHEN list_name = 'medications' THEN m_qty ELSE 1 END) END AS quantity
FROM q
