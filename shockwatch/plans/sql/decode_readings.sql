-- over: readings
SELECT msg_id, kafka_partition, kafka_offset, broker_ts,
       CASE WHEN reject_reason IS NULL THEN uid END AS userid,
       CASE WHEN reject_reason IS NULL THEN ts END AS time,
       CASE WHEN reject_reason IS NULL THEN x END AS acc, reject_reason
FROM decoded
