-- over: reading_store
SELECT seq, time, strftime(time, '%H:%M:%S') AS time_label, strftime(time, '%Y-%m-%d %H:%M:%S %f') AS time_text,
       acc, mean, std, status
FROM (SELECT CAST(max(rn) OVER (PARTITION BY userid) - rn + 1 AS INTEGER) AS seq, * FROM latest WHERE userid = 11)
