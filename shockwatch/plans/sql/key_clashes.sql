-- over: readings
SELECT userid, time, count(*) AS readings, count(DISTINCT acc) AS distinct_acc, min(acc) AS min_acc,
       max(acc) AS max_acc
FROM accepted GROUP BY userid, time HAVING count(DISTINCT acc) >= 2
