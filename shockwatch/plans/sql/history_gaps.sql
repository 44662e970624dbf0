-- over: readings
WITH r AS (SELECT DISTINCT userid, date_trunc('millisecond', time) AS time FROM accepted),
k AS (SELECT DISTINCT userid, date_trunc('millisecond', timezone('UTC', time)) AS time FROM history_keys),
f AS (SELECT r.*, k.userid IS NOT NULL AS stored FROM r LEFT JOIN k ON r.userid = k.userid AND r.time = k.time),
n AS (SELECT *, CASE WHEN time - lag(time) OVER u <= INTERVAL 60 SECOND AND NOT lag(stored) OVER u THEN 0 ELSE 1 END AS s
      FROM f WINDOW u AS (PARTITION BY userid ORDER BY time)),
g AS (SELECT *, sum(s) OVER (PARTITION BY userid ORDER BY time) AS gap FROM n)
SELECT userid, min(time) AS gap_start, max(time) AS gap_end, count(*) AS missing FROM g WHERE NOT stored GROUP BY userid, gap
