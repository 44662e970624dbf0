-- over: readings
SELECT m.msg_id, m.kafka_partition, m.kafka_offset, count(*) AS times_committed, count(DISTINCT c.run_id) AS runs
FROM sensor_messages m JOIN offset_commits c
  ON m.kafka_partition = c.kafka_partition AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset
WHERE c.committed_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
