-- Distinct change events per database, table and operation.
WITH ev AS (SELECT DISTINCT "value" FROM change_feed WHERE "value" IS NOT NULL)
SELECT json_extract_string("value", '$.source.db') AS db, json_extract_string("value", '$.source.table') AS "table",
  json_extract_string("value", '$.op') AS op, count(*) AS events,
  make_timestamp(min(json_extract("value", '$.ts_ms')::BIGINT) * 1000) AS first_ts,
  make_timestamp(max(json_extract("value", '$.ts_ms')::BIGINT) * 1000) AS last_ts
FROM ev GROUP BY 1, 2, 3
