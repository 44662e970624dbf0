-- over: readings
WITH alerts AS (SELECT userid, window_start, max(time) AS time FROM labelled WHERE status = 'danger' GROUP BY ALL),
gps AS (SELECT msg_id, CASE WHEN is_object AND json_type(value, '$.gps') = 'OBJECT' THEN value END AS value FROM fields),
sent AS (SELECT a.userid, a.time, a.msg_id, json_extract_string(g.value, '$.gps.lat') AS lat, json_extract_string(g.value, '$.gps.lon') AS lon
         FROM accepted a JOIN gps g USING (msg_id)),
fixes AS (SELECT userid, time, msg_id, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon FROM sent
          WHERE regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
valid AS (SELECT * FROM fixes WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
          QUALIFY row_number() OVER (PARTITION BY userid, time ORDER BY msg_id DESC) = 1)
SELECT a.userid, a.window_start, a.time, v.lat, v.lon, v.time AS fix_time,
       (epoch_us(a.time) - epoch_us(v.time)) / 1e6 AS fix_age_seconds
FROM alerts a ASOF LEFT JOIN valid v ON a.userid = v.userid AND a.time >= v.time
