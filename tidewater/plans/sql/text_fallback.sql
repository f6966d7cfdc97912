-- Non-null values of the entity topics that are not one JSON object.
SELECT DISTINCT topic, "partition", "offset", "value" AS message
FROM topic_records
WHERE topic IN ('user-events', 'address-events') AND "value" IS NOT NULL
  AND NOT coalesce(CASE WHEN json_valid("value") THEN json_type("value") = 'OBJECT' END, false)
