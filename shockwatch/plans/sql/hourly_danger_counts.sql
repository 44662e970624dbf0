-- over: readings
SELECT time_bucket(INTERVAL 1 HOUR, time, TIMESTAMP '1970-01-01') AS hour, count(*) AS readings,
       count(*) FILTER (WHERE status = 'danger') AS danger_readings, count(DISTINCT userid) AS active_users,
       count(DISTINCT userid) FILTER (WHERE status = 'danger') AS danger_users
FROM labelled GROUP BY hour
