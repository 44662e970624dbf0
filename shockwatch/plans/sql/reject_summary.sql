-- over: readings
SELECT hour, reject_reason, rejects, messages FROM (
    SELECT hour, reject_reason, rejects, sum(rejects) OVER (PARTITION BY hour) AS messages FROM (
        SELECT time_bucket(INTERVAL 1 HOUR, broker_ts, TIMESTAMP '1970-01-01') AS hour, reject_reason,
               count(*) AS rejects
        FROM decoded GROUP BY ALL))
WHERE reject_reason IS NOT NULL
