-- over: readings
SELECT userid, time, acc FROM accepted
