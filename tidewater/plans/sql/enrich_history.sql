-- Every enrichment row: records and 30 s timers as triggers, 60 min retention.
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
), trig AS (
  SELECT user_id, route, entity, epoch_us(event_time) AS t, 0 AS kind, topic, "partition", "offset"
  FROM routed WHERE route IN ('user', 'address')
  UNION ALL
  SELECT DISTINCT user_id, 'timer' AS route, NULL AS entity, epoch_us(event_time) + 30000000 AS t, 1 AS kind,
         '' AS topic, -1 AS "partition", -1 AS "offset"
  FROM routed WHERE route = 'user'
), st AS (
  SELECT *,
    last_value(CASE WHEN route = 'user' THEN struct_pack(ut := t, u := entity) END IGNORE NULLS) OVER w AS usr,
    list(CASE WHEN route = 'address' THEN struct_pack(at := t, a := entity) END) OVER w AS addrs
  FROM trig
  WINDOW w AS (PARTITION BY user_id ORDER BY t, kind, topic, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), history AS (
  SELECT 'enriched' AS source_type,
  usr.u.entity_type AS entity_type,
  usr.u.user_id AS user_id,
  usr.u.address_id AS address_id,
  usr.u.email AS email,
  usr.u.name AS name,
  usr.u.street AS street,
  usr.u.city AS city,
  usr.u."timestamp" AS "timestamp",
    list_transform(list_filter(addrs, lambda x: x IS NOT NULL AND t - x.at < 3600000000), lambda x: x.a) AS addresses,
    len(list_filter(addrs, lambda x: x IS NOT NULL AND t - x.at < 3600000000))::INTEGER AS address_count,
    make_timestamp(t) AS enriched_at,
    'user_with_addresses' AS enrichment_type, 'user_address_enrichment' AS processed_by, usr.u.user_id AS original_user_id,
    t, kind, topic, "partition", "offset"
  FROM st
  WHERE usr IS NOT NULL AND t - usr.ut < 3600000000
)
SELECT source_type, entity_type, user_id, address_id, email, name, street, city, "timestamp", addresses, address_count, enriched_at, enrichment_type, processed_by, original_user_id FROM history
