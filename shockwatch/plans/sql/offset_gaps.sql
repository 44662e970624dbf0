-- over: readings
SELECT kafka_partition, prev + 1 AS gap_from, kafka_offset AS gap_until, kafka_offset - prev - 1 AS missing FROM (
    SELECT kafka_partition, kafka_offset, lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS prev
    FROM sensor_messages)
WHERE kafka_offset > prev + 1
