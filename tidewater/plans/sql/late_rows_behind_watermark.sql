-- Records more than 10 minutes behind the greatest earlier time of their partition.
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "key", "value", event_time FROM topic_records)
, prior AS (
  SELECT topic, "partition", "offset", event_time,
    max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM rec
)
SELECT topic, "partition", "offset", event_time, (epoch_us(before) - epoch_us(event_time)) / 1e6 AS lateness
FROM prior WHERE epoch_us(before) - epoch_us(event_time) > 600000000
