-- Each user's address records in order, with their count.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", event_time FROM topic_records WHERE topic IN ('user-events', 'address-events')
), flagged AS (
  SELECT *, coalesce(CASE WHEN json_valid("value") THEN json_type("value") = 'OBJECT' END, false) AS is_object FROM rec
), dec AS (
  SELECT topic, "partition", "offset", "key", "value", event_time, is_object,
    CASE WHEN is_object THEN json_extract_string("value", '$.entity_type') END AS entity_type,
    CASE WHEN is_object THEN json_extract_string("value", '$.user_id') END AS user_id,
    CASE WHEN is_object THEN json_extract_string("value", '$.address_id') END AS address_id,
    CASE WHEN is_object THEN json_extract_string("value", '$.email') END AS email,
    CASE WHEN is_object THEN json_extract_string("value", '$.name') END AS name,
    CASE WHEN is_object THEN json_extract_string("value", '$.street') END AS street,
    CASE WHEN is_object THEN json_extract_string("value", '$.city') END AS city,
    CASE WHEN is_object THEN json_extract_string("value", '$.timestamp') END AS "timestamp"
  FROM flagged
), typed AS (
  SELECT *, coalesce(entity_type, CASE WHEN email IS NOT NULL OR name IS NOT NULL THEN 'user'
                                       WHEN street IS NOT NULL OR address_id IS NOT NULL THEN 'address' END) AS resolved_type
  FROM dec
), reasoned AS (
  SELECT *, CASE WHEN NOT is_object THEN 'not_json'
                 WHEN resolved_type IS NULL OR resolved_type NOT IN ('user', 'address') THEN 'unknown_type'
                 WHEN user_id IS NULL THEN 'no_user_id' END AS reason
  FROM typed
), routed AS (
  SELECT *, CASE WHEN reason IS NULL THEN resolved_type ELSE 'rejected' END AS route,
    struct_pack(entity_type := entity_type, user_id := user_id, address_id := address_id, email := email, name := name, street := street, city := city, timestamp := "timestamp") AS entity
  FROM reasoned
), latest AS (
  SELECT * FROM routed WHERE route = 'user'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
), children AS (
  SELECT user_id, list(entity ORDER BY event_time, topic, "partition", "offset") AS addresses, count(*)::INTEGER AS address_count
  FROM routed WHERE route = 'address' GROUP BY user_id
)
SELECT user_id, addresses, address_count FROM children
