-- Records of the two entity topics, one row per position.
SELECT DISTINCT topic, "partition", "offset", "key", "value", event_time
FROM topic_records
WHERE topic IN ('user-events', 'address-events')
