-- uses: holdout_split, momentum_backtest
SELECT b.series,
    avg((b.y_true - b.y_hat) * (b.y_true - b.y_hat)) AS mse,
    avg(abs(b.y_true - b.y_hat)) AS mae,
    count(*) AS n_val
FROM momentum_backtest b
JOIN holdout_split h ON b.ticker = h.ticker AND b.bar_end = h.bar_end
WHERE h.role = 'validate'
GROUP BY b.series
