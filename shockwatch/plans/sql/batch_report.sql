-- over: readings
SELECT batch_start, count(*) AS records, 'Records in this batch: ' || count(*) AS line
FROM (SELECT time_bucket(INTERVAL 10 SECOND, broker_ts, TIMESTAMP '1970-01-01') AS batch_start FROM fields)
GROUP BY batch_start
