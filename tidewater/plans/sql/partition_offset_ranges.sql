-- Offset ranges, records, gaps and repeated rows per topic partition.
WITH landed AS (
  SELECT topic, "partition", "offset", event_time FROM topic_records
  UNION ALL SELECT topic, "partition", "offset", event_time FROM order_records
  UNION ALL SELECT topic, "partition", "offset", event_time FROM change_feed
), per_offset AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min(event_time) AS lo, max(event_time) AS hi
  FROM landed GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS records,
  max("offset") - min("offset") + 1 - count(*) AS gaps, (sum(copies) - count(*))::BIGINT AS repeated_rows,
  min(lo) AS min_time, max(hi) AS max_time
FROM per_offset GROUP BY topic, "partition"
