-- uses: momentum_backtest
SELECT series, ticker, bar_end, date, y_true, y_hat, weight, weight * y_true + 0.0 AS pnl
FROM (
    SELECT *, y_hat / (sum(abs(y_hat)) OVER (PARTITION BY series, date) + 1e-9) + 0.0 AS weight
    FROM momentum_backtest
)
