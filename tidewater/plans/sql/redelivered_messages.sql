-- Records sent more than once: same topic, key, value and time at several positions.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "key", "value", event_time FROM topic_records)
SELECT topic, "key", "value", event_time, list("offset" ORDER BY "offset") AS offsets, count(*)::INTEGER AS copies
FROM rec GROUP BY topic, "key", "value", event_time HAVING count(*) >= 2
