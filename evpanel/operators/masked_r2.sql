-- uses: momentum_backtest
-- 1 - SSE/SST over rows with a nonzero target; constant target: 1 if exact else 0.
SELECT s.series,
    CASE WHEN COALESCE(u.n, 0) < 2 THEN NULL
         WHEN u.sst = 0 THEN CASE WHEN u.sse = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - u.sse / u.sst END AS r2,
    COALESCE(u.n, 0) AS n_usable
FROM (SELECT DISTINCT series FROM momentum_backtest) s
LEFT JOIN (
    SELECT b.series, count(*) AS n,
        sum((b.y_true - b.y_hat) * (b.y_true - b.y_hat)) AS sse,
        sum((b.y_true - m.mean_y) * (b.y_true - m.mean_y)) AS sst
    FROM momentum_backtest b
    JOIN (SELECT series, avg(y_true) AS mean_y FROM momentum_backtest WHERE y_true <> 0 GROUP BY series) m
        ON b.series = m.series
    WHERE b.y_true <> 0
    GROUP BY b.series
) u ON s.series = u.series
