-- over: readings
WITH lost AS (SELECT l.* FROM labelled l JOIN sensor_messages m USING (msg_id)
              WHERE NOT EXISTS (SELECT 1 FROM offset_commits c WHERE c.committed_at IS NOT NULL AND c.kafka_partition = m.kafka_partition
                                AND m.kafka_offset >= c.from_offset AND m.kafka_offset < c.until_offset)),
history AS (SELECT userid, time, window_start, arg_max(acc, acc) AS acc, arg_max(mean, acc) AS mean, arg_max(std, acc) AS std,
                   arg_max(status, acc) AS status FROM labelled GROUP BY ALL)
SELECT userid, time, acc, mean, std, status, (userid, time) IN (SELECT (userid, time) FROM lost) AS recovered
FROM history WHERE (userid, window_start) IN (SELECT (userid, window_start) FROM lost)
