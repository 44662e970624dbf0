-- over: reading_store
SELECT userid, CAST(max(rn) OVER (PARTITION BY userid) - rn + 1 AS INTEGER) AS seq, time, acc, mean, std, status
FROM latest
