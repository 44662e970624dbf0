-- over: readings
SELECT msg_id, kafka_partition, kafka_offset, broker_ts, userid, time, acc FROM accepted
