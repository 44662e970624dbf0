-- over: readings
SELECT m.msg_id, m.kafka_partition, m.kafka_offset, timezone('UTC', m.broker_ts) AS broker_ts,
       EXISTS (SELECT 1 FROM offset_commits c WHERE c.committed_at IS NULL AND c.kafka_partition = m.kafka_partition
               AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset) AS in_uncommitted,
       m.kafka_offset >= r.resume_offset AS after_last_commit
FROM sensor_messages m
JOIN (SELECT l.kafka_partition, coalesce(d.until, l.first) AS resume_offset
      FROM (SELECT kafka_partition, min(kafka_offset) AS first FROM sensor_messages GROUP BY 1) l
      LEFT JOIN (SELECT kafka_partition, max(until_offset) AS until FROM offset_commits
                 WHERE committed_at IS NOT NULL GROUP BY 1) d USING (kafka_partition)) r USING (kafka_partition)
WHERE NOT EXISTS (SELECT 1 FROM offset_commits c WHERE c.committed_at IS NOT NULL AND c.kafka_partition = m.kafka_partition
                  AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset)
