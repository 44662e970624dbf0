-- over: reading_store
SELECT userid, segment, min(time) AS start_time, max(time) AS end_time,
       first(mean ORDER BY time) - 2.0 * first(std ORDER BY time) AS lower,
       first(mean ORDER BY time) + 2.0 * first(std ORDER BY time) AS upper
FROM (SELECT userid, time, mean, std,
             1 + sum(CASE WHEN prev_seen AND prev_mean IS DISTINCT FROM mean THEN 1 ELSE 0 END)
                   OVER (PARTITION BY userid ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
      FROM (SELECT *, lag(mean) OVER (PARTITION BY userid ORDER BY time) AS prev_mean,
                   lag(true, 1, false) OVER (PARTITION BY userid ORDER BY time) AS prev_seen FROM compacted))
GROUP BY userid, segment
