-- The per-field text scan: first "NAME": value match, trimmed of characters up to space.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "value", event_time
  FROM topic_records WHERE topic IN ('user-events', 'address-events')
), flagged AS (
  SELECT *, coalesce(starts_with("value", '{') AND ends_with("value", '}'), false) AS scanned FROM rec
), scan AS (
  SELECT *,
    regexp_extract("value", '"entity_type"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f1,
    regexp_extract("value", '"user_id"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f2,
    regexp_extract("value", '"address_id"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f3,
    regexp_extract("value", '"email"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f4,
    regexp_extract("value", '"name"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f5,
    regexp_extract("value", '"street"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f6,
    regexp_extract("value", '"city"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f7,
    regexp_extract("value", '"timestamp"[\s\x0B]*:[\s\x0B]*"?([^,}"]+)"?', 1) AS f8,
    (SELECT string_agg(chr(c::INTEGER), '' ORDER BY c) FROM range(0, 33) t(c)) AS ws
  FROM flagged
)
SELECT topic, "partition", "offset",
  CASE WHEN scanned AND f1 <> '' THEN trim(f1, ws) END AS entity_type,
  CASE WHEN scanned AND f2 <> '' THEN trim(f2, ws) END AS user_id,
  CASE WHEN scanned AND f3 <> '' THEN trim(f3, ws) END AS address_id,
  CASE WHEN scanned AND f4 <> '' THEN trim(f4, ws) END AS email,
  CASE WHEN scanned AND f5 <> '' THEN trim(f5, ws) END AS name,
  CASE WHEN scanned AND f6 <> '' THEN trim(f6, ws) END AS street,
  CASE WHEN scanned AND f7 <> '' THEN trim(f7, ws) END AS city,
  CASE WHEN scanned AND f8 <> '' THEN trim(f8, ws) END AS "timestamp",
  CASE WHEN "value" IS NOT NULL AND NOT scanned THEN "value" END AS message,
  event_time
FROM scan
