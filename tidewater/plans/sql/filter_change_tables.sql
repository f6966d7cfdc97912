-- Change-feed records of the mydb.users table.
SELECT topic, "partition", "offset",
  json_extract_string("value", '$.source.db') AS db, json_extract_string("value", '$.source.table') AS "table",
  json_extract_string("value", '$.op') AS op
FROM change_feed
WHERE "value" IS NOT NULL
  AND json_extract_string("value", '$.source.db') || '.' || json_extract_string("value", '$.source.table') = 'mydb.users'
