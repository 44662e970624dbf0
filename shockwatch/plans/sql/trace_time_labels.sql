-- over: reading_store
SELECT userid, time, strftime(time, '%H:%M:%S') AS time_label FROM compacted
