-- over: readings
WITH paused AS (SELECT *, coalesce(broker_ts - lag(broker_ts) OVER arrivals > INTERVAL 60 SECOND, true) AS starts
                FROM accepted WINDOW arrivals AS (PARTITION BY userid ORDER BY broker_ts, msg_id)),
runs AS (SELECT *, count_if(starts) OVER (PARTITION BY userid ORDER BY broker_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM paused),
leads AS (SELECT userid, run, greatest(quantile_disc(epoch_us(time) - epoch_us(broker_ts), 0.5), 0) AS lead FROM runs GROUP BY ALL),
corrected AS (SELECT r.*, l.lead, r.time - to_microseconds(l.lead) AS corrected_time FROM runs r JOIN leads l USING (userid, run)),
placed AS (SELECT *, avg(acc) OVER place AS mean, stddev_pop(acc) OVER place AS std FROM corrected
           WINDOW place AS (PARTITION BY userid, time_bucket(INTERVAL 10 SECOND, corrected_time, TIMESTAMP '1970-01-01')))
SELECT msg_id, userid, time, corrected_time, lead / 1e6 AS lead_seconds,
       CASE WHEN std > 0 AND abs(acc - mean) > 2.0 * std * (1 + 1e-9) THEN 'danger' ELSE 'safe' END AS status
FROM placed
