-- over: readings
WITH altered AS (SELECT userid, time, (row_number() OVER (ORDER BY msg_id) - 1) % 101 = 0 AS injected,
                        acc + CASE WHEN injected THEN 10.0 ELSE 0.0 END AS acc FROM accepted),
placed AS (SELECT s.window_seconds, a.injected, a.acc, avg(a.acc) OVER place AS mean, stddev_pop(a.acc) OVER place AS std
           FROM altered a, (SELECT DISTINCT window_seconds FROM detector_settings) s
           WINDOW place AS (PARTITION BY s.window_seconds, a.userid, time_bucket(to_seconds(s.window_seconds), a.time, TIMESTAMP '1970-01-01'))),
ratios AS (SELECT window_seconds, injected, CASE WHEN std > 0 THEN abs(acc - mean) / std ELSE 0 END AS ratio FROM placed),
counts AS (SELECT window_seconds, ratio, count(*) AS n, count_if(injected) AS hits FROM ratios GROUP BY ALL),
totals AS (SELECT window_seconds, sum(hits) AS wanted, 2 * sum(hits) FILTER (ratio > 2 * (1 + 1e-9))
                  / (sum(hits) + coalesce(sum(n) FILTER (ratio > 2 * (1 + 1e-9)), 0)) AS default_f1 FROM counts GROUP BY ALL),
cuts AS (SELECT window_seconds, ratio, coalesce(lead(ratio) OVER down, 0) AS below, sum(n) OVER down AS found, sum(hits) OVER down AS both_
         FROM counts WINDOW down AS (PARTITION BY window_seconds ORDER BY ratio DESC)),
scored AS (SELECT *, (ratio + below) / 2 / (1 + 1e-9) AS k, 2 * both_ / (found + wanted) AS f1
           FROM cuts JOIN totals USING (window_seconds) WHERE ratio > below * (1 + 1e-9))
SELECT window_seconds, k, f1 AS best_f1, both_ / found AS precision, both_ / wanted AS recall, coalesce(default_f1, 0) AS default_f1
FROM scored QUALIFY row_number() OVER (PARTITION BY window_seconds ORDER BY f1 DESC, k DESC) = 1
