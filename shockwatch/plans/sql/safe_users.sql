-- over: readings
SELECT window_start, userid FROM labelled GROUP BY window_start, userid
HAVING count(*) FILTER (WHERE status = 'danger') = 0
