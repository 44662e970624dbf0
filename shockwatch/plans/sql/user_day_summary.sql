-- over: readings
SELECT userid, CAST(time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE status = 'danger') AS danger_readings, min(acc) AS min_acc, max(acc) AS max_acc,
       avg(acc) AS mean_acc
FROM labelled GROUP BY userid, day
