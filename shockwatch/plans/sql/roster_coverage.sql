-- over: readings
SELECT userid, bool_or(on_roster) AS on_roster, sum(n) AS readings, max(last_time) AS last_time FROM (
    SELECT userid, true AS on_roster, 0 AS n, CAST(NULL AS TIMESTAMP) AS last_time FROM wearers
    UNION ALL
    SELECT userid, false, count(*), max(time) FROM accepted GROUP BY userid)
GROUP BY userid
