-- over: readings
SELECT userid, window_start, count(*) AS n, sum(acc) AS sum_acc, sum(acc * acc) AS sum_sq FROM windowed GROUP BY userid, window_start
