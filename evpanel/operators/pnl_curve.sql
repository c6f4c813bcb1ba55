-- uses: daily_pnl
SELECT series, date, daily_pnl, cum_pnl,
    max(cum_pnl) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
    cum_pnl - max(cum_pnl) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 0.0 AS drawdown
FROM (
    SELECT series, date, daily_pnl,
        sum(daily_pnl) OVER (PARTITION BY series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM daily_pnl
)
