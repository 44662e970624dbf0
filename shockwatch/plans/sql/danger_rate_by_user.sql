-- over: readings
SELECT userid, count(*) AS readings, count(*) FILTER (WHERE status = 'danger') AS danger_readings,
       count(DISTINCT window_start) AS windows,
       count(DISTINCT window_start) FILTER (WHERE status = 'danger') AS danger_windows,
       count(*) FILTER (WHERE status = 'danger') / count(*) AS danger_rate
FROM labelled GROUP BY userid
