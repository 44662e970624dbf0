-- over: readings
SELECT msg_id, userid, time, acc, window_start, mean, std, status FROM labelled WHERE status = 'danger'
