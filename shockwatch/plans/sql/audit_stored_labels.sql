-- over: reading_store
SELECT userid, time, status, expected FROM (
    SELECT userid, time, status,
           CASE WHEN std > 0 AND abs(acc - mean) > 2.0 * std * (1 + 1e-9) THEN 'danger' ELSE 'safe' END AS expected
    FROM compacted WHERE mean IS NOT NULL AND std IS NOT NULL)
WHERE status IS DISTINCT FROM expected
