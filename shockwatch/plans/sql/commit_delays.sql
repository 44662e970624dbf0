-- over: readings
SELECT c.commit_id, c.run_id, c.kafka_partition, count(*) AS messages, max(timezone('UTC', m.broker_ts)) AS last_broker_ts,
       (epoch_us(timezone('UTC', c.committed_at)) - epoch_us(max(timezone('UTC', m.broker_ts)))) / 1000000.0 AS delay_seconds
FROM offset_commits c JOIN sensor_messages m
  ON m.kafka_partition = c.kafka_partition AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset
WHERE c.committed_at IS NOT NULL GROUP BY c.commit_id, c.run_id, c.kafka_partition, c.committed_at
