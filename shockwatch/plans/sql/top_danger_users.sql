-- over: readings
SELECT CAST(row_number() OVER (ORDER BY danger_windows DESC, danger_readings DESC, userid) AS INTEGER) AS rank,
       userid, danger_windows, danger_readings
FROM (SELECT userid, count(*) FILTER (WHERE status = 'danger') AS danger_readings,
             count(DISTINCT window_start) FILTER (WHERE status = 'danger') AS danger_windows
      FROM labelled GROUP BY userid)
WHERE danger_windows > 0 QUALIFY rank <= 10
