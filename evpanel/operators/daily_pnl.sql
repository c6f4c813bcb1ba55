-- uses: momentum_backtest
SELECT series, date, avg(pnl) AS daily_pnl, count(*) AS n_rows
FROM momentum_backtest
GROUP BY series, date
