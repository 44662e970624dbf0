-- over: readings
SELECT msg_id, userid, time, broker_ts, (epoch_us(time) - epoch_us(broker_ts)) / 1000000.0 AS lead_seconds
FROM accepted WHERE time > broker_ts
