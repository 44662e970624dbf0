WITH docs AS (
    SELECT DISTINCT userid, status, time AS time_text, batch_id, timezone('UTC', written_at) AS written_at
    FROM status_docs
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{1,6}')
                THEN try_strptime(substr(time_text, 1, 19), '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(CAST(rpad(substr(time_text, 21), 6, '0') AS BIGINT)) END AS time
    FROM docs
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY userid
                                 ORDER BY batch_id, written_at, (status = 'danger'), time NULLS FIRST) AS seq
    FROM parsed
), current AS (
    SELECT userid, status, time, batch_id, written_at FROM ordered
    QUALIFY seq = max(seq) OVER (PARTITION BY userid)
), changes AS (
    SELECT userid, batch_id, written_at,
           lag({'status': status, 'time': time}) OVER (PARTITION BY userid ORDER BY seq) AS old_val,
           {'status': status, 'time': time} AS new_val
    FROM ordered
    QUALIFY old_val IS NULL OR old_val IS DISTINCT FROM new_val
)
