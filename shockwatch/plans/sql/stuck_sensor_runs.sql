-- over: readings
SELECT userid, min(time) AS start_time, max(time) AS end_time, count(*) AS readings, min(acc) AS acc FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> acc THEN 1 ELSE 0 END)
                OVER (PARTITION BY userid ORDER BY time, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM (SELECT userid, time, msg_id, acc, lag(acc) OVER (PARTITION BY userid ORDER BY time, msg_id) AS prev FROM accepted))
GROUP BY userid, run HAVING count(*) >= 20
