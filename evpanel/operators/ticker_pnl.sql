-- uses: momentum_backtest
SELECT series, ticker, sum(pnl) AS total_pnl, count(*) AS n_days
FROM momentum_backtest
GROUP BY series, ticker
ORDER BY total_pnl DESC, ticker ASC
