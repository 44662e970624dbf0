-- resume_after_restart: reference result in DuckDB over the landed tables.
WITH landed AS (SELECT kafka_partition, min(kafka_offset) AS first FROM sensor_messages GROUP BY 1),
done AS (SELECT kafka_partition, max(until_offset) AS until FROM offset_commits WHERE committed_at IS NOT NULL GROUP BY 1),
resume AS (SELECT l.kafka_partition, coalesce(d.until, l.first) AS resume_offset FROM landed l LEFT JOIN done d USING (kafka_partition))
SELECT r.kafka_partition, r.resume_offset, count(m.msg_id) AS pending
FROM resume r LEFT JOIN sensor_messages m ON m.kafka_partition = r.kafka_partition AND m.kafka_offset >= r.resume_offset
GROUP BY ALL
