-- over: readings
SELECT userid, window_start, count(*) AS n, min(acc) AS acc FROM windowed
GROUP BY userid, window_start HAVING count(*) >= 2 AND min(acc) = max(acc)
