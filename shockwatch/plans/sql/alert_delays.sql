-- over: readings
SELECT l.userid, l.window_start, min(l.time) AS danger_time, min(l.broker_ts) AS arrived_at,
       min(timezone('UTC', c.committed_at)) AS raised_at,
       (epoch_us(min(timezone('UTC', c.committed_at))) - epoch_us(min(l.time))) / 1e6 AS delay_seconds
FROM labelled l JOIN sensor_messages m USING (msg_id)
LEFT JOIN offset_commits c ON c.committed_at IS NOT NULL AND c.kafka_partition = m.kafka_partition
                          AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset
WHERE l.status = 'danger' GROUP BY l.userid, l.window_start
