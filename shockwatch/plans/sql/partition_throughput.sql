-- over: readings
SELECT kafka_partition, time_bucket(INTERVAL 1 MINUTE, broker_ts, TIMESTAMP '1970-01-01') AS minute,
       count(*) AS records, count(*) / 60.0 AS per_second
FROM fields GROUP BY ALL
