-- over: readings
SELECT DISTINCT window_start, userid FROM windowed
