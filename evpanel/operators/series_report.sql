-- uses: momentum_backtest, pnl_curve, masked_r2, direction_accuracy
SELECT d.series, t.n_tickers, d.n_days, d.total_pnl, d.mean_daily_pnl, d.sharpe_ratio, d.max_drawdown, d.win_rate,
    r.r2 AS global_r2_test, a.accuracy AS global_acc_test
FROM (
    SELECT series, count(*) AS n_days, sum(daily_pnl) AS total_pnl, avg(daily_pnl) AS mean_daily_pnl,
        avg(daily_pnl) / (stddev_samp(daily_pnl) + 1e-9) * sqrt(252) AS sharpe_ratio,
        min(drawdown) AS max_drawdown,
        avg(CASE WHEN daily_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
    FROM pnl_curve GROUP BY series
) d
JOIN (SELECT series, count(DISTINCT ticker) AS n_tickers FROM momentum_backtest GROUP BY series) t ON d.series = t.series
JOIN masked_r2 r ON d.series = r.series
JOIN direction_accuracy a ON d.series = a.series
