-- over: reading_store
SELECT userid, time, acc, mean, std, status FROM compacted WHERE userid = 11
