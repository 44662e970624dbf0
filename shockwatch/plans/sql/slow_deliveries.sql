-- over: readings
SELECT msg_id, userid, time, broker_ts, (epoch_us(broker_ts) - epoch_us(time)) / 1000000.0 AS lag_seconds
FROM accepted WHERE (epoch_us(broker_ts) - epoch_us(time)) / 1000000.0 > 600
