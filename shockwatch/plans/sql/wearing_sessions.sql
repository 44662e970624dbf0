-- over: readings
WITH r AS (SELECT DISTINCT userid, time FROM accepted),
n AS (SELECT *, CASE WHEN time - lag(time) OVER u <= INTERVAL 60 SECOND THEN 0 ELSE 1 END AS s FROM r WINDOW u AS (PARTITION BY userid ORDER BY time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY userid ORDER BY time) AS session FROM n),
q AS (SELECT userid, min(time) AS session_start, max(time) AS session_end, count(*) AS readings,
             CASE WHEN count(*) > 1 THEN (count(*) - 1) / (epoch_us(max(time)) - epoch_us(min(time))) * 1e6 END AS observed_hz
      FROM g GROUP BY userid, session)
SELECT q.*, w.sample_hz, CASE WHEN isfinite(w.sample_hz) AND w.sample_hz > 0 THEN observed_hz / w.sample_hz END AS delivered_share
FROM q LEFT JOIN wearers w USING (userid)
