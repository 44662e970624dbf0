-- over: readings
SELECT msg_id, userid, window_start, time, acc FROM labelled WHERE status = 'danger'
QUALIFY time = max(time) OVER (PARTITION BY userid, window_start)
