-- over: readings
SELECT msg_id, userid, time, status FROM labelled
