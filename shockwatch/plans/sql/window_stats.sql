-- over: readings
SELECT userid, window_start, window_start + INTERVAL 10 SECOND AS window_end, n, mean, std FROM stats
