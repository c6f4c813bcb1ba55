-- uses: ticker_features
-- The last-return rule per contract on rows with RET_1; each row is one day.
SELECT p.series, p.ticker, count(*) AS n_days, sum(pnl) AS total_pnl, avg(pnl) AS mean_daily_pnl,
    avg(pnl) / (stddev_samp(pnl) + 1e-9) * sqrt(252) AS sharpe_ratio,
    min(cum - peak) + 0.0 AS max_drawdown,
    avg(CASE WHEN pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
    CASE WHEN count(*) FILTER (WHERE y_true <> 0) < 2 THEN NULL
         WHEN min(y_true) FILTER (WHERE y_true <> 0) = max(y_true) FILTER (WHERE y_true <> 0)
             THEN CASE WHEN sum((y_true - y_hat) * (y_true - y_hat)) FILTER (WHERE y_true <> 0) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - sum((y_true - y_hat) * (y_true - y_hat)) FILTER (WHERE y_true <> 0)
             / sum((y_true - m.mean_y) * (y_true - m.mean_y)) FILTER (WHERE y_true <> 0) END AS r2_test,
    CASE WHEN count(*) FILTER (WHERE y_true <> 0) < 2 THEN NULL
         ELSE avg(CASE WHEN sign(y_hat) = sign(y_true) THEN 1.0 ELSE 0.0 END) FILTER (WHERE y_true <> 0) END AS acc_test
FROM (
    SELECT *, max(cum) OVER (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM (
        SELECT series, ticker, bar_end, y_true, y_hat, pnl,
            sum(pnl) OVER (PARTITION BY ticker ORDER BY bar_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM (
            SELECT series, ticker, bar_end, label AS y_true, RET_1 AS y_hat,
                CAST(sign(RET_1) AS DOUBLE) * label + 0.0 AS pnl
            FROM ticker_features WHERE RET_1 IS NOT NULL
        )
    )
) p
LEFT JOIN (
    SELECT ticker, avg(label) AS mean_y FROM ticker_features WHERE RET_1 IS NOT NULL AND label <> 0 GROUP BY ticker
) m ON p.ticker = m.ticker
GROUP BY p.series, p.ticker
