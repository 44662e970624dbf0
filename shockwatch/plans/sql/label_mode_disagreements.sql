-- over: readings
SELECT l.msg_id, l.userid, l.time, l.status AS event_status, a.status AS arrival_status
FROM labelled l JOIN (
    SELECT msg_id, CASE WHEN std > 0 AND abs(acc - mean) > 2.0 * std * (1 + 1e-9) THEN 'danger' ELSE 'safe' END AS status
    FROM (SELECT msg_id, acc,
                 avg(acc) OVER (PARTITION BY userid, time_bucket(INTERVAL 10 SECOND, broker_ts, TIMESTAMP '1970-01-01')) AS mean,
                 stddev_pop(acc) OVER (PARTITION BY userid, time_bucket(INTERVAL 10 SECOND, broker_ts, TIMESTAMP '1970-01-01')) AS std
          FROM accepted)) a USING (msg_id)
WHERE l.status <> a.status
