-- over: readings
SELECT msg_id, seq, userid, time, CASE WHEN seq % 101 = 0 THEN acc + 10.0 ELSE acc END AS acc, seq % 101 = 0 AS injected
FROM (SELECT *, row_number() OVER (ORDER BY msg_id) - 1 AS seq FROM accepted)
