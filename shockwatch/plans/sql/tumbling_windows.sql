-- over: readings
SELECT msg_id, userid, time, window_start, window_start + INTERVAL 10 SECOND AS window_end FROM windowed
