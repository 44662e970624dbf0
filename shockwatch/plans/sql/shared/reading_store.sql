WITH store AS (
    SELECT userid, timezone('UTC', time) AS time, CAST(acc AS DOUBLE) AS acc, CAST(mean AS DOUBLE) AS mean,
           CAST(std AS DOUBLE) AS std, status, batch_id
    FROM reading_store
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY userid, time
                                 ORDER BY batch_id DESC, acc DESC NULLS LAST, mean DESC NULLS LAST,
                                          std DESC NULLS LAST, status DESC NULLS LAST) AS pick
    FROM store
), compacted AS (
    SELECT userid, time, acc, mean, std, status, batch_id FROM ranked WHERE pick = 1
), latest AS (
    SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY time DESC) AS INTEGER) AS rn,
           time, acc, mean, std, status
    FROM compacted QUALIFY rn <= 100
)
