-- over: reading_store
SELECT userid, time, strftime(time, '%Y-%m-%d %H:%M:%S %f') AS time_text FROM store
