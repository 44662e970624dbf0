-- over: readings
SELECT msg_id, userid, window_start, abs(acc - mean) AS deviation, 2.0 * std AS threshold,
       CASE WHEN std <> 0 THEN abs(acc - mean) / std END AS z
FROM labelled
