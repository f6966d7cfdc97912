-- The users change events with their key and original text, each once.
WITH ev AS (
  SELECT "value", min("key") AS "key" FROM change_feed
  WHERE "value" IS NOT NULL
    AND json_extract_string("value", '$.source.db') = 'mydb' AND json_extract_string("value", '$.source.table') = 'users'
  GROUP BY "value"
), flat AS (
  SELECT "value", "key", json_extract_string("value", '$.op') AS op,
    CASE WHEN coalesce(json_type("value", '$.before'), 'NULL') = 'NULL' THEN NULL
         ELSE struct_pack(id := json_extract("value", '$.before.id')::BIGINT,
                          name := json_extract_string("value", '$.before.name'),
                          email := json_extract_string("value", '$.before.email')) END AS before,
    CASE WHEN coalesce(json_type("value", '$.after'), 'NULL') = 'NULL' THEN NULL
         ELSE struct_pack(id := json_extract("value", '$.after.id')::BIGINT,
                          name := json_extract_string("value", '$.after.name'),
                          email := json_extract_string("value", '$.after.email')) END AS after,
    json_extract("value", '$.ts_ms')::BIGINT AS ts_ms,
    json_extract_string("value", '$.source.file') AS file,
    json_extract("value", '$.source.pos')::BIGINT AS pos,
    json_extract("value", '$.source.row')::INTEGER AS "row"
  FROM ev
), seqd AS (
  SELECT *, row_number() OVER (ORDER BY CASE WHEN op = 'r' THEN 0 ELSE 1 END, CASE WHEN op = 'r' THEN coalesce(after.id, before.id) END,
                                        CASE WHEN op <> 'r' THEN file END, CASE WHEN op <> 'r' THEN pos END,
                                        CASE WHEN op <> 'r' THEN "row" END, "value") AS seq,
    coalesce(after.id, before.id) AS id
  FROM flat
)
SELECT id, op, before, after, "key", "value" FROM seqd
