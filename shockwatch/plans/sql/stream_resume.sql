-- over: readings
SELECT d.msg_id, d.kafka_partition, d.kafka_offset, d.broker_ts,
       CASE WHEN reject_reason IS NULL THEN uid END AS userid,
       CASE WHEN reject_reason IS NULL THEN ts END AS time,
       CASE WHEN reject_reason IS NULL THEN x END AS acc, reject_reason
FROM decoded d LEFT JOIN (
    SELECT kafka_partition, max(until_offset) AS until FROM offset_commits WHERE committed_at IS NOT NULL GROUP BY 1
) c USING (kafka_partition)
WHERE c.until IS NULL OR d.kafka_offset >= c.until
