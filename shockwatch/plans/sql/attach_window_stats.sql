-- over: readings
SELECT msg_id, userid, time, acc, window_start, mean, std FROM labelled
