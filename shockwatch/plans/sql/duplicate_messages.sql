-- over: readings
SELECT arg_min(msg_id, (broker_ts, msg_id)) AS first_msg_id, count(*) AS copies,
       (epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))) / 1000000.0 AS spread_seconds
FROM fields WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
